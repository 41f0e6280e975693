"""Ingestion edge cases on rows built by the tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from barwise.operators.resample import resample_bars, resample_ticks
from barwise.plans.ingest import merge_bar_files
from barwise.sources.bar_files import parse_bar_lines, read_bars_dir
from barwise.sources.rates import ingest_rates
from barwise.sources.ticks import ingest_ticks

T0 = datetime(2025, 1, 6)


def test_hourly_bar_takes_whole_hour(spark):
    # 60 one-minute bars; the highest high sits in the last minute
    rows = [("S", T0 + timedelta(minutes=k), 1.0, 1.0 + (0.5 if k == 59 else 0.0), 0.9, 1.0 + k / 1000, 1)
            for k in range(60)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double, tick_volume long")
    out = resample_bars(df, 3600).collect()
    assert len(out) == 1 and out[0].high == 1.5 and out[0].close == 1.059 and out[0].bars == 60


def test_tick_bars_order_ties_by_tick_id(spark):
    rows = [(2, "S", T0, 1.2), (1, "S", T0, 1.1), (3, "S", T0 + timedelta(minutes=20), 1.3)]
    df = spark.createDataFrame(rows, "tick_id long, symbol string, ts timestamp, bid double")
    got = sorted(resample_ticks(df, 900).collect(), key=lambda r: r.ts)
    assert (got[0].open, got[0].close, got[0].ticks) == (1.1, 1.2, 2)
    assert got[1].ts == T0 + timedelta(minutes=15)


def test_bar_file_lines(spark):
    # made-up export lines, with the usual damage
    lines = [
        ("exports/m15/eurusd_M15.csv", 1, "Date;Time;Open;High;Low;Close;Volume\r"),
        ("exports/m15/eurusd_M15.csv", 2, "2025.01.06;00:00;1.1;1.2;1.0;1.15;10\r"),
        ("exports/m15/eurusd_M15.csv", 3, "   "),
        ("exports/m15/eurusd_M15.csv", 4, "DATE;TIME;OPEN;HIGH;LOW;CLOSE;VOLUME"),
        ("exports/m15/eurusd_M15.csv", 5, "2025.01.06;00:15;1.15;n/a;1.1;1.12;5"),
        ("exports/m15/eurusd_M15.csv", 6, "notice: export truncated"),
        ("exports/m15/eurusd_M15.csv", 7, "2025.13.06;00:30;1.1;1.2;1.0;1.15;1"),
        ("exports/m15/EURUSD_M15.csv", 1, "2025.01.06;00:00;1.3;1.4;1.2;1.35;7"),
        ("exports/m15/GBPNOK.CK_M15.CSV", 2, "2025.01.06;00:00;13.1;13.2;13.0;13.15;3"),
        ("exports/m15/GBPNOK.CK_M15.txt", 2, "2025.01.06;00:15;13.1;13.2;13.0;13.15;3"),
        ("exports/m15/GBPNOK.CK_M15.csv.bak", 2, "2025.01.06;00:30;13.1;13.2;13.0;13.15;3"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    bars, quarantine = parse_bar_lines(df)
    got = {(r.symbol, r.ts): r.open for r in bars.collect()}
    # the greater (file_name, line_no) wins a repeated (symbol, ts): 'eurusd' sorts after 'EURUSD'
    assert got == {("EURUSD", T0): 1.1, ("GBPNOK.CK", T0): 13.1}
    assert sorted((r.line_no, r.reason) for r in quarantine.collect()) == [
        (5, "bad_number"), (6, "field_count"), (7, "bad_timestamp")]


def test_rates_ingest_quarantines_and_collapses(spark):
    t = 1_736_121_600
    rows = [("S", t, 1.0, 1.2, 0.9, 1.1), ("S", t, 1.0, 1.2, 0.9, 1.1), ("S", t + 900, 0.0, 0.0, 0.0, 0.0),
            ("S", t + 1800, 1.0, 1.05, 1.02, 1.04), ("S", t + 2700, 1.0, 1.01, 0.9, 1.005)]
    df = spark.createDataFrame([(*r, 5, 7, 0) for r in rows],
                               "symbol string, time long, open double, high double, low double, close double, "
                               "tick_volume long, spread int, real_volume long")
    path = spark.conf.get("barwise.output.dir") + "/rates_input"
    df.write.mode("overwrite").parquet(path)
    bars, quarantine = ingest_rates(spark.read.parquet(path))
    assert sorted(r.ts.timestamp() for r in bars.collect()) == [t, t + 2700]
    assert sorted(r.reason for r in quarantine.collect()) == ["low_above_body", "non_positive_price"]


def test_ticks_ingest(spark):
    rows = [(1, "S", T0, T0, 1.0, 1.1, None), (1, "S", T0, T0, 1.0, 1.1, None), (2, "S", T0, T0, None, 1.1, 1.0),
            (3, "S", T0, T0, 0.0, 1.1, 1.0), (4, "S", T0, T0, 1.2, 1.1, 1.0), (5, "S", T0, T0 + timedelta(hours=3), 1.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "tick_id long, symbol string, ts timestamp, received_at timestamp, bid double, ask double, volume double")
    clean, quarantine = ingest_ticks(df)
    got = sorted((r.tick_id, r.mid, r.spread) for r in clean.collect())
    assert [g[0] for g in got] == [1, 5] and got[1][2] == 0.0
    assert sorted(r.reason for r in quarantine.collect()) == ["crossed_quote", "missing_quote", "non_positive_quote"]
    assert clean.filter(F.col("tick_id") == 1).first().volume is None


def test_folder_of_bar_files(spark, tmp_path):
    """Made-up export files with the usual damage, in nested folders; some are no .csv files."""
    head = "Date;Time;Open;High;Low;Close;Volume\r\n"
    files = {
        "new one/EURUSD+_M15.csv": head + "2025.01.06;00:00;1.1;1.2;1.0;1.15;10\r\n\r\n2025.01.06;00:00;1.1;1.2;1.0;1.15;10\r\n",
        "a/b/gbpnok.ck_m15_old.CSV": head + "2025.01.06;00:15;1.15;n/a;1.1;1.2;4\n2025.02.30;00:15;1;1;1;1;1\nnotice: ü;;\n2025.01.06;00:30;1;2;1;2;0;9",
        "a/empty_M15.csv": "", "a/c_M15.txt": "2025.01.06;00:30;9;9;9;9;9\n", "a/c_M15.csv.bak": "2025.01.06;00:30;9;9;9;9;9\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    out = str(tmp_path / "out")
    bars = merge_bar_files(spark, str(tmp_path), out).collect()
    assert [tuple(r) for r in bars] == [("new one/EURUSD+_M15.csv", "EURUSD+", T0, 1.1, 1.2, 1.0, 1.15, 10.0)] * 2
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert {r.file_name for r in bad} == {"a/b/gbpnok.ck_m15_old.CSV"}
    assert sorted((r.line, r.reason) for r in bad) == [
        ("2025.01.06;00:15;1.15;n/a;1.1;1.2;4", "bad_number"), ("2025.01.06;00:30;1;2;1;2;0;9", "field_count"),
        ("2025.02.30;00:15;1;1;1;1;1", "bad_timestamp"), ("notice: ü;;", "field_count")]
    counts = {r.file_name[-7:]: (r.lines, r.accepted, r.skipped, r.rejected) for r in spark.read.parquet(f"{out}/files").collect()}
    assert counts == {"M15.csv": (4, 2, 2, 0), "old.CSV": (5, 0, 1, 4)}


def test_comma_separated_bar_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Date,Time,Open,High,Low,Close,Volume\n2025.01.06,00:15,1.1,1.2,1.0,1.15,10\n")
    bars, quarantine, _ = read_bars_dir(spark, str(tmp_path / "a.csv"), sep=",")
    assert [(r.symbol, r.ts, r.close) for r in bars.collect()] == [("A", T0 + timedelta(minutes=15), 1.15)] and not quarantine.count()
