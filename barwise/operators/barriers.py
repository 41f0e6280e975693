"""First-touch labels for many barrier settings at once, and for horizons of any length.

``labels`` puts the path of the following bars on every row, which is quick for
a few bars. Here a row block is searched as a whole: highest and lowest prices
over 1, 2, 4, ... bars tell in a few steps where a price first reaches a
level. Each distinct distance from the close is searched once, however many
settings share it, and no row carries a path.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from barwise.operators.labels import BUY, HOLD, SELL
from barwise.operators.passage import RangeExtremes
from barwise.operators.series import BLOCK, DEFAULT_BLOCK_ROWS, LEN, OWN, POS, with_blocks


def _labels(high: np.ndarray, low: np.ndarray, close: np.ndarray, settings: Sequence[tuple[float, float, int]]) -> np.ndarray:
    """Label of each bar (rows) for each setting (columns); bars beyond the end are never hit."""
    extremes, start = RangeExtremes(low, high, max(h for *_, h in settings)), np.arange(1, len(close) + 1)
    nowhere = np.full(len(close), np.inf)
    found = {}

    def bars_until(sign: int, distance: float, past: bool) -> np.ndarray:
        """Bars until a price reaches the close plus or minus a distance, or (``past``) goes beyond it."""
        if (sign, distance, past) not in found:
            level = close + distance if sign > 0 else close - distance
            level = np.nextafter(level, sign * np.inf) if past else level
            at = extremes.first_reaching(start, -nowhere, level) if sign > 0 else extremes.first_reaching(start, level, nowhere)
            found[sign, distance, past] = at - start + 1
        return found[sign, distance, past]

    columns = []
    for sl, tp, h in settings:
        buy, buy_stop, sell, sell_stop = (np.minimum(bars_until(*search), h + 1) for search in ((1, tp, True), (-1, sl, False), (-1, tp, True), (1, sl, False)))
        columns.append(np.where((sell < sell_stop) & (sell <= buy), SELL, np.where(buy < buy_stop, BUY, HOLD)))
    return np.stack(columns, axis=1)


def first_touch_labels(series: DataFrame, settings: Sequence[tuple[float, float, int]], by: str = "symbol",
                       rows: int = DEFAULT_BLOCK_ROWS, name: str = "labels") -> DataFrame:
    """Add ``name``: one first-touch label for each (stop, target, horizon), as by ``label_first_touch``.

    A label is null where the horizon reaches beyond the series. ``series`` is
    positioned and has high, low and close without nulls.
    """
    blocks = with_blocks(series, fwd=max(h for *_, h in settings), rows=rows)
    kept = [f for f in blocks.schema.fields if f.name not in (BLOCK, OWN)]

    def label(block: pa.Table) -> pa.Table:
        block = block.sort_by(POS)
        labels = _labels(*(block[c].to_numpy() for c in ("high", "low", "close")), settings)
        left = (block[LEN].to_numpy() - 1 - block[POS].to_numpy())[:, None]
        short = left < np.array([h for *_, h in settings])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(labels) + 1) * len(settings), pa.int32()),
                                         pa.array(labels.ravel(), pa.int32(), mask=short.ravel()))
        own = block[OWN]
        return block.select([f.name for f in kept]).append_column(name, lists).filter(own)

    schema = StructType([*kept, StructField(name, ArrayType(IntegerType()))])
    return blocks.groupBy(by, BLOCK).applyInArrow(label, schema)
