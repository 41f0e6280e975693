"""barwise: market bar analytics on Spark.

Turns ticks and open/high/low/close bars for many instruments into resampled
bars, technical indicators, barrier outcome labels, look-back sample tensors,
model evaluations and order tickets. Every operator takes and returns a
Spark DataFrame keyed by ``(symbol, ts)`` and scales out by splitting long
series into fixed-size row blocks rather than giving each symbol one task.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers need not
    have it installed to run its pandas functions."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
