"""Indicators by name, for parameter sweeps and grids.

``register_indicator`` makes a builder available under a name; builders take
keyword parameters plus ``name`` (the output column) and return an
``Indicator``. ``inputs`` records which bar columns it reads: ``c`` (close),
``hl``, ``hlc`` or ``ohlc``.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame

from barwise.operators import indicators as ind
from barwise.operators.series import DEFAULT_BLOCK_ROWS

INPUT_KINDS = ("c", "hl", "hlc", "ohlc")

_REGISTRY: dict[str, tuple[str, Callable[..., ind.Indicator]]] = {}


def register_indicator(name: str, inputs: str, builder: Callable[..., ind.Indicator]) -> None:
    """Make ``builder`` available to ``indicator_sweep`` and ``indicator_grid``."""
    kind = inputs.lower()
    if kind not in INPUT_KINDS:
        raise ValueError(f"inputs must be one of {INPUT_KINDS}, got {inputs!r}")
    _REGISTRY[name.lower()] = (kind, builder)


def lookup(name: str) -> tuple[str, Callable[..., ind.Indicator]]:
    """The input kind and builder registered under ``name`` (any case)."""
    try:
        return _REGISTRY[name.lower()]
    except KeyError:
        raise KeyError(f"unknown indicator {name!r}; registered: {sorted(_REGISTRY)}") from None


def registered() -> list[str]:
    """Names of all registered indicators."""
    return sorted(_REGISTRY)


def indicator_sweep(series: DataFrame, name: str, periods, by: str = "symbol",
                    rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One column ``{name}_{period}`` per period of the named indicator."""
    _, builder = lookup(name)
    specs = [builder(length=int(p), name=f"{name}_{p}") for p in periods]
    return ind.add_indicators(series, specs, by, rows)


def grid_column_name(name: str, params: dict) -> str:
    """``name`` then each key and value, joined by underscores (``bbu_length_20_k_2``)."""
    parts = [name]
    for k, v in params.items():
        if isinstance(v, float) and v.is_integer():
            v = int(v)
        parts += [str(k), str(v)]
    return "_".join(parts)


def indicator_grid(series: DataFrame, name: str, params: list[dict], by: str = "symbol",
                   rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One column per parameter dict of a close-based indicator."""
    kind, builder = lookup(name)
    if kind != "c":
        raise ValueError(f"indicator_grid takes close-based indicators; {name!r} reads {kind!r}")
    specs = [builder(**p, name=grid_column_name(name, p)) for p in params]
    return ind.add_indicators(series, specs, by, rows)


register_indicator("ema", "c", lambda length, name=None, **kw: ind.ema(length, name=name, **kw))
register_indicator("sma", "c", lambda length, name=None, **kw: ind.sma(length, name=name, **kw))
register_indicator("rsi", "c", lambda length, name=None, **kw: ind.rsi(length, name=name, **kw))
register_indicator(
    "bbu", "c", lambda length, k=2.0, name=None: ind.bollinger(length, k, upper=name or f"bbu_{length}", lower=""))
register_indicator(
    "bbl", "c", lambda length, k=2.0, name=None: ind.bollinger(length, k, upper="", lower=name or f"bbl_{length}"))
register_indicator("midprice", "hl", lambda length, name=None: ind.midprice(length, name=name))
register_indicator("atr", "hlc", lambda length, name=None: ind.atr(length, name=name, tr_col=f"_tr_for_{name or length}"))
register_indicator("true_range", "hlc", lambda length=None, name=None: ind.true_range(name or "true_range"))
register_indicator("bop", "ohlc", lambda length=None, name=None: ind.balance_of_power(name or "bop"))
register_indicator("doji", "ohlc", lambda length=None, name=None: ind.doji(name=name or "doji"))
register_indicator("williams_r", "hlc", lambda length=14, name=None: ind.williams_r(length, name or f"williams_r_{length}"))
register_indicator("cci", "hlc", lambda length=14, name=None: ind.cci(length, name or f"cci_{length}"))
