"""Exported bar files: ``date;time;open;high;low;close;volume`` text.

``read_bars_dir`` scans the files of a folder, ``parse_bar_lines`` a table that
already holds one row per file line. Both read a line in the same way: blank
lines and headers are skipped, and a line that cannot be read goes to a
quarantine with its file and the reason; it never becomes a bar with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DATE = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$"
TIME = r"^[0-9]{2}:[0-9]{2}$"
TS_FORMAT = "yyyy.MM.dd HH:mm"
FIELDS = ("date", "time", "open", "high", "low", "close", "volume")



def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line) of all ``.csv`` files below ``folder``, subfolders included, or of a single file.

    ``file_name`` is the path below the folder. Large files are read in several
    tasks; the order of lines is not kept.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    path = files.makeQualified(path)
    root = (path if files.getFileStatus(path).isDirectory() else path.getParent()).toUri().getPath()
    files = (spark.read.schema("line string").option("recursiveFileLookup", True).option("lineSep", "\n")
             .option("pathGlobFilter", "*.[cC][sS][vV]").text(folder))
    # Spark gives file addresses, in which a space reads %20; a plus sign stands for itself.
    address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substr(F.regexp_replace(address, "^[^:/]+:(//[^/]*)?", ""), F.lit(len(root.rstrip("/")) + 2))
    return files.select(below.alias("file_name"), "line")


def symbol_from_file(file_name: Column) -> Column:
    """Base name up to ``_M15`` (any case), upper-cased."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    sym = F.regexp_extract(base, r"(?i)^(.*?)_M15", 1)
    return F.upper(F.when(sym == "", F.regexp_replace(base, r"(?i)\.csv$", "")).otherwise(sym))


def read_fields(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Add ``outcome`` ('accepted', 'skipped' or why a line is rejected) and ``bar`` (ts, prices, volume; null unless accepted).

    Lines are trimmed (carriage returns included); blank lines and headers
    (first field ``Date``, any case) are skipped. A data line has exactly seven
    fields: a valid date and time, then five plain decimal numbers.
    """
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    f = [F.try_element_at(F.split(text, rf"\Q{sep}\E", -1), F.lit(k + 1)) for k in range(8)]
    ts = F.try_to_timestamp(F.concat_ws(" ", f[0], f[1]), F.lit(TS_FORMAT))
    numbers = [F.coalesce(f[k].rlike(NUMBER), F.lit(False)) for k in range(2, 7)]
    outcome = (
        F.when((F.coalesce(text, F.lit("")) == "") | (F.lower(F.trim(f[0])) == "date"), "skipped")
        .when(f[6].isNull() | f[7].isNotNull(), "field_count")
        .when(~(f[0].rlike(DATE) & f[1].rlike(TIME)) | ts.isNull(), "bad_timestamp")
        .when(~(numbers[0] & numbers[1] & numbers[2] & numbers[3] & numbers[4]), "bad_number")
        .otherwise("accepted"))
    bar = F.struct(ts.alias("ts"), *[f[k].try_cast("double").alias(FIELDS[k]) for k in range(2, 7)])
    return lines.withColumn("outcome", outcome).withColumn("bar", F.when(F.col("outcome") == "accepted", bar))


def rejected(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Lines of ``read_fields`` that could not be read, with the reason."""
    return lines.filter(~F.col("outcome").isin("accepted", "skipped")).select(*columns, F.col("outcome").alias("reason"))


def read_bars_dir(spark: SparkSession, folder: str, sep: str = ";") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bars, quarantine and line counts of all ``.csv`` files below ``folder``.

    Files are appended as they are: repeated lines and overlapping files keep
    all their rows. The counts tell for each file how many lines were accepted,
    skipped and rejected; they add up to its lines.
    """
    lines = read_fields(read_lines(spark, folder), sep)
    bars = lines.filter("outcome = 'accepted'").select("file_name", symbol_from_file(F.col("file_name")).alias("symbol"), "bar.*")
    count = lambda test: F.count_if(test).alias
    outcome = F.col("outcome")
    counts = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), count(outcome == "accepted")("accepted"), count(outcome == "skipped")("skipped"),
        count(~outcome.isin("accepted", "skipped"))("rejected"))
    return bars, rejected(lines, ["file_name", "line"]), counts


def parse_bar_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed bars and a quarantine from a table of file lines.

    Only ``.csv`` files count; lines are read as by ``read_fields``. Repeated
    (symbol, ts) keep the line with the greatest (file_name, line_no).
    """
    lines = read_fields(lines.filter(F.lower(F.col("file_name")).endswith(".csv")))
    good = lines.filter("outcome = 'accepted'").select(symbol_from_file(F.col("file_name")).alias("symbol"), "bar", "file_name", "line_no")
    bars = good.groupBy("symbol", "bar.ts").agg(F.max_by("bar", F.struct("file_name", "line_no")).alias("bar")).select(
        "symbol", "ts", *[F.col(f"bar.{c}").alias(c) for c in FIELDS[2:]])
    return bars, rejected(lines, ["file_name", "line_no", "line"])
