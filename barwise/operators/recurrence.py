"""Blocked linear recurrences ``y[i] = (f[i] * y[i-1] + x[i]) / d[i]``.

EMA, Wilder's ATR and the Heikin-Ashi open all have this form, which no
built-in window function computes. Each row block (see ``series``) is solved
on its own from a zero start, giving ``z`` and the running product ``p`` of
``f / d``. Each block's end map (its total product and end value from zero)
is computed alongside in the JVM; per symbol the maps are chained into
carries (one row per block, a small table), and every row adds
``p * carry`` (Blelloch's blocked scan). Inside a block the recurrence runs in row order, so a series
that fits in one block gets exactly the sequential result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barwise.operators.series import BLOCK, POS, small


@dataclass(frozen=True)
class Recurrence:
    """One recurrence: output name and per-row factor, term and divisor."""

    name: str
    factor: Column
    term: Column
    divisor: Column | None = None

    def resumed(self, known: Column, value: Column) -> Recurrence:
        """The same recurrence going on from rows whose ``value`` is already known."""
        divisor = F.lit(1.0) if self.divisor is None else self.divisor
        return Recurrence(self.name, F.when(known, 0.0).otherwise(self.factor), F.when(known, value).otherwise(self.term),
                          F.when(known, 1.0).otherwise(divisor))


def _solve(f: list, x: list, d: list) -> tuple[list, list]:
    """Run one block in order from y = 0; return values and running products."""
    y = 0.0
    p = 1.0
    ys = [0.0] * len(f)
    ps = [0.0] * len(f)
    for k in range(len(f)):
        fk, dk = f[k], d[k]
        if dk == 1.0:
            y = fk * y + x[k]
            p = p * fk
        else:
            y = (fk * y + x[k]) / dk
            p = p * fk / dk
        ys[k] = y
        ps[k] = p
    return ys, ps


def _nan_to_null(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c))


def block_ends(staged: DataFrame, names: list[str], by: str) -> DataFrame:
    """Each block's map ``y_in -> A * y_in + B`` for every recurrence, in the JVM.

    With ``g = f / d`` and ``u = x / d``, ``A`` is the product of ``g`` over
    the block and ``B`` the sum of ``u[j]`` times the product of ``g`` after
    row ``j``. Suffix products come from a running window in reverse row order
    over log factors (zero factors counted apart), so no second pass of the
    pandas solver is needed. Factors must be non-negative, as they are for
    moving averages and smoothed ranges.
    """
    rev = Window.partitionBy(by, BLOCK).orderBy(F.desc(POS)).rowsBetween(Window.unboundedPreceding, -1)
    cols, aggs = {}, []
    for n in names:
        g = F.col(f"_f_{n}") / F.col(f"_d_{n}")
        u = F.col(f"_x_{n}") / F.col(f"_d_{n}")
        zeros = F.coalesce(F.sum(F.when(g == 0, 1).otherwise(0)).over(rev), F.lit(0))
        logs = F.coalesce(F.sum(F.when(g != 0, F.log(g))).over(rev), F.lit(0.0))
        cols[f"_t_{n}"] = u * F.when(zeros > 0, F.lit(0.0)).otherwise(F.exp(logs))
        cols[f"_g_{n}"] = g
    weighted = staged.select(by, BLOCK, POS, *[F.col(c) for c in staged.columns if c.startswith(("_f_", "_x_", "_d_"))])
    weighted = weighted.withColumns(cols)
    for n in names:
        g = F.col(f"_g_{n}")
        aggs += [
            F.sum(f"_t_{n}").alias(f"_z_{n}"),
            F.when(F.count_if(g == 0) > 0, F.lit(0.0)).otherwise(
                F.exp(F.coalesce(F.sum(F.when(g != 0, F.log(g))), F.lit(0.0)))).alias(f"_p_{n}"),
        ]
    return weighted.groupBy(by, BLOCK).agg(*aggs)


def linear_scan(df: DataFrame, recs: list[Recurrence], by: str = "symbol", chained: bool = True) -> DataFrame:
    """Add one column per recurrence to a blocked series (own rows only).

    Without ``chained`` each series is one block, and needs nothing from others.

    ``df`` must carry ``by``, ``_pb`` and ``i``. Inputs that are null count
    as NaN and make the rest of the series NaN, which comes out as null.
    """
    names = [r.name for r in recs]
    inputs = {}
    for r in recs:
        inputs[f"_f_{r.name}"] = r.factor.cast("double")
        inputs[f"_x_{r.name}"] = r.term.cast("double")
        divisor = r.divisor if r.divisor is not None else F.lit(1.0)
        inputs[f"_d_{r.name}"] = divisor.cast("double")
    staged = df.withColumns(inputs)
    in_cols = list(inputs)
    fields = [fld for fld in staged.schema.fields if fld.name not in in_cols]
    extra = []
    for n in names:
        extra += [StructField(f"_z_{n}", DoubleType()), StructField(f"_p_{n}", DoubleType())]
    local_schema = StructType(fields + extra)

    def solve_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(POS, kind="stable")
        for n in names:
            f = pdf[f"_f_{n}"].astype("float64").fillna(math.nan).tolist()
            x = pdf[f"_x_{n}"].astype("float64").fillna(math.nan).tolist()
            d = pdf[f"_d_{n}"].astype("float64").fillna(math.nan).tolist()
            z, p = _solve(f, x, d)
            pdf[f"_z_{n}"] = z
            pdf[f"_p_{n}"] = p
        return pdf.drop(columns=in_cols)

    solved = staged.groupBy(by, BLOCK).applyInPandas(solve_block, local_schema)
    if not chained:
        return solved.withColumns({n: _nan_to_null(f"_z_{n}") for n in names}).drop(*[f.name for f in extra])
    ends = block_ends(staged, names, by)

    by_type = df.schema[by].dataType
    carry_schema = StructType(
        [StructField(by, by_type), StructField(BLOCK, df.schema[BLOCK].dataType)]
        + [StructField(f"_c_{n}", DoubleType()) for n in names]
    )

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BLOCK, kind="stable")
        out = pd.DataFrame({by: pdf[by].to_numpy(), BLOCK: pdf[BLOCK].to_numpy()})
        for n in names:
            carry = 0.0
            carries = []
            for z, p in zip(pdf[f"_z_{n}"].tolist(), pdf[f"_p_{n}"].tolist()):
                carries.append(carry)
                carry = p * carry + z
            out[f"_c_{n}"] = carries
        return out

    carries = ends.groupBy(by).applyInPandas(chain, carry_schema)
    joined = solved.join(small(carries), [by, BLOCK])
    result = joined.withColumns(
        {n: F.col(f"_z_{n}") + F.col(f"_p_{n}") * F.col(f"_c_{n}") for n in names}
    ).withColumns({n: _nan_to_null(n) for n in names})
    drop = [f"_{k}_{n}" for n in names for k in ("z", "p", "c")]
    return result.drop(*drop)
