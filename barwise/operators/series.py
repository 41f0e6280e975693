"""Row positions and row blocks for per-symbol bar series.

Indicators and labels are defined on row positions (``i``, 0-based, in time
order per symbol), not on time. A plain ``Window.partitionBy("symbol")``
would put a whole instrument into one task, which fails once one busy symbol
holds a large share of all rows. Instead:

1. ``with_positions`` numbers rows inside (symbol, time block) groups and adds
   each block's offset from a small table of per-block counts. Every group is
   bounded by its time span, never by the series length.
2. ``with_blocks`` cuts each series into fixed-size row blocks of
   ``block_rows`` rows and copies the ``back`` rows before and ``fwd`` rows
   after each block into it (a halo), so bounded row frames such as
   ``rowsBetween(-back, fwd)`` see exactly the rows they would see in one
   unbroken series. Windows then run over ``partitionBy(symbol, _pb)``.
3. ``own_rows`` drops the halo copies again.

Everything stays in the DataFrame API; the extra shuffles are one per
distinct halo requirement, and the count and offset tables are tiny. These
tables are joined by ``small``: left to itself, Spark may broadcast the rows
instead and work on the series in as few tasks as the small table has. Blocks
are dealt out by ``dealt``, as work on them costs far more than reading them.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

# Rows per block. Large enough that halos are a small fraction of a block,
# small enough that one block fits comfortably in a task's memory.
DEFAULT_BLOCK_ROWS = 262_144
# Width of the time blocks used while numbering rows (one day).
DEFAULT_TIME_BLOCK_SECONDS = 86_400
BLOCK_ROWS_CONF = "barwise.block.rows"

POS = "i"
LEN = "n_bars"
BLOCK = "_pb"
OWN = "_own"


def block_rows(spark: SparkSession) -> int:
    """Rows per block for this session (conf ``barwise.block.rows``)."""
    return int(spark.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS)))


def small(df: DataFrame) -> DataFrame:
    """A table with a few rows per series, to be joined to the series' rows where these lie."""
    return df.hint("shuffle_hash")


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Rows over all shuffle partitions, those of equal ``keys`` together.

    Adaptive execution would merge partitions by the few bytes that bars have, and
    leave matrices and recurrences, which take long per bar, to a few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def with_positions(
    df: DataFrame,
    by: str = "symbol",
    ts: str = "ts",
    dedupe: bool = False,
    time_block_seconds: int = DEFAULT_TIME_BLOCK_SECONDS,
) -> DataFrame:
    """Add ``i`` (0-based position in ``ts`` order per ``by``) and ``n_bars``.

    With ``dedupe`` rows repeating a ``(by, ts)`` pair are kept once; use it
    only where such rows are copies of each other.
    """
    tb = F.floor(F.unix_micros(F.col(ts)) / F.lit(time_block_seconds * 1_000_000))
    staged = df.withColumn("_tb", tb.cast("long")).repartition(by, "_tb")
    if dedupe:
        staged = staged.dropDuplicates([by, "_tb", ts])
    local = staged.withColumn(
        "_li", F.row_number().over(Window.partitionBy(by, "_tb").orderBy(ts)) - 1
    )
    counts = staged.groupBy(by, "_tb").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(by).orderBy("_tb").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(
        by,
        "_tb",
        (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(by)).alias(LEN),
    )
    return (
        local.join(small(offsets), [by, "_tb"])
        .withColumn(POS, (F.col("_off") + F.col("_li")).cast("int"))
        .drop("_tb", "_li", "_off")
    )


def with_blocks(df: DataFrame, back: int = 0, fwd: int = 0, rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Assign row blocks ``_pb`` and copy halo rows into neighbouring blocks.

    A row at position ``i`` belongs to block ``i div rows`` (``_own`` true) and
    is copied to every other block whose own rows lie within ``back`` rows
    after it or ``fwd`` rows before it (``_own`` false). Needs ``i`` and
    ``n_bars`` from ``with_positions``.
    """
    if back < 0 or fwd < 0 or rows < 1:
        raise ValueError("back and fwd must be >= 0 and rows >= 1")
    own = F.expr(f"{POS} div {rows}")
    if back == 0 and fwd == 0:
        return df.withColumn(BLOCK, own).withColumn(OWN, F.lit(True))
    lo = F.expr(f"greatest(0L, ({POS} - {fwd}) div {rows})")
    hi = F.expr(f"least(({POS} + {back}) div {rows}, ({LEN} - 1) div {rows})")
    return df.withColumn(BLOCK, F.explode(F.sequence(lo, hi))).withColumn(OWN, F.col(BLOCK) == own)


def block_window(by: str = "symbol") -> WindowSpec:
    """Window over one row block of one series, in position order."""
    return Window.partitionBy(by, BLOCK).orderBy(POS)


def own_rows(df: DataFrame) -> DataFrame:
    """Keep each row once (its own block), dropping halo copies."""
    return df.filter(F.col(OWN)).drop(OWN)


def windowed(
    df: DataFrame,
    columns: dict[str, Callable[[WindowSpec], Column]],
    back: int = 0,
    fwd: int = 0,
    by: str = "symbol",
    rows: int = DEFAULT_BLOCK_ROWS,
    keep_block: bool = False,
) -> DataFrame:
    """Compute window columns that look at most ``back`` rows behind and
    ``fwd`` rows ahead, on a positioned series.

    ``columns`` maps output names to functions of the block window spec; they
    are evaluated in order, so later ones may use earlier ones.
    """
    w = block_window(by)
    out = dealt(with_blocks(df, back, fwd, rows), by, BLOCK)
    for name, fn in columns.items():
        out = out.withColumn(name, fn(w))
    out = own_rows(out)
    return out if keep_block else out.drop(BLOCK)


def running_max(df: DataFrame, keys: list[str], value: str, name: str, pos: str = POS,
                rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over rows of the same ``keys``
    with position <= ``pos`` (nulls ignored).

    Computed per row block of ``rows`` positions, plus a carry from earlier
    blocks taken from a small table of one row per block, so no task holds a
    whole series.
    """
    blk = "_rm_blk"
    staged = df.withColumn(blk, F.expr(f"{pos} div {rows}"))
    w = Window.partitionBy(*keys, blk).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_rm_in", F.max(value).over(w))
    blocks = staged.groupBy(*keys, blk).agg(F.max(value).alias("_rm_bmax"))
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*keys, blk, F.max("_rm_bmax").over(before).alias("_rm_carry"))
    return (
        staged.join(small(carry), [*keys, blk])
        .withColumn(name, F.greatest("_rm_in", "_rm_carry"))
        .drop(blk, "_rm_in", "_rm_carry")
    )


def running_extremes(df: DataFrame, cols: list[str], by: str = "symbol", rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``{c}_min`` and ``{c}_max``: the extremes of ``c`` over all rows of the series up to and including each (nulls ignored).

    Each row block is scanned on its own; what came before it is taken from a
    table of one row per block.
    """
    block = "_ex_blk"
    both = [(c, name, agg, join) for c in cols for name, agg, join in ((f"{c}_min", F.min, F.least), (f"{c}_max", F.max, F.greatest))]
    staged = df.withColumn(block, F.expr(f"{POS} div {rows}"))
    before = Window.partitionBy(by).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = staged.groupBy(by, block).agg(*[agg(c).alias(name) for c, name, agg, _ in both])
    carried = blocks.select(by, block, *[agg(name).over(before).alias(f"_{name}") for _, name, agg, _ in both])
    inside = Window.partitionBy(by, block).orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    found = staged.withColumns({name: agg(c).over(inside) for c, name, agg, _ in both}).join(small(carried), [by, block])
    return found.withColumns({name: join(name, f"_{name}") for _, name, _, join in both}).drop(block, *[f"_{name}" for _, name, _, _ in both])
