"""Exact and approximate medians of many numeric columns at once.

``F.median`` keeps every distinct value of a column in one aggregation buffer,
which does not survive a large table.  ``exact_medians`` narrows the search by
counting instead.  Each column has a bracket of values that holds its middle ranks:

1. a quantile sketch of the values in the bracket proposes a narrower one;
2. an exact count of the values below, on and between its ends tells whether the
   middle ranks are still inside, and whether they are the ends themselves.

The first sketch leaves about four of 1,000 values in the bracket, later ones four of 10,000
of these, and once few are left the sketch is exact.  So a column with a common median takes
one round, others take two, and a hundred billion rows take four.  Every pass is one plain aggregate over all columns, and
only brackets and counts reach the driver, whatever the size of the table.

NaN and null are ignored.  The median of an even count is the mean of the two middle
values, as NumPy computes it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def _value(c: str) -> Column:
    """The column as double, with NaN turned into NULL."""
    x = F.col(c).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = DEFAULT_ACCURACY) -> dict[str, float | None]:
    """Median per column from a mergeable quantile sketch.

    With n values the returned value has at most about n/accuracy values more on
    either side than an exact median; it is always one of the column's values.
    """
    if not cols:
        return {}
    row = df.agg(*[F.percentile_approx(_value(c), 0.5, accuracy).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


@dataclass
class _Bracket:
    """Values from ``low`` to ``high`` of a column with ``n`` values: ``below`` are smaller, ``inside`` are within.

    It is cut at the middle ranks, or beside them by ``margin``, a share of its values.
    """

    n: int
    low: float
    high: float
    below: int
    inside: int
    margin: float

    def shares(self) -> list[float]:
        first, last = (self.n - 1) // 2 - self.below, self.n // 2 - self.below
        return [max(0.0, (first + 0.5) / self.inside - self.margin), min(1.0, (last + 0.5) / self.inside + self.margin)]


def exact_medians(df: DataFrame, cols: list[str], accuracy: int = DEFAULT_ACCURACY,
                  max_rounds: int = 20) -> dict[str, float | None]:
    """Exact median per column; None for a column without values."""
    if not cols:
        return {}
    values = df.select(*[_value(c).alias(f"x{i}") for i, c in enumerate(cols)])
    margin, coarse = 2.0 / accuracy, max(accuracy // 10, 10)  # a close sketch of all values would take most of the time
    ends = f"array({0.5 - min(0.5, 2 / coarse):.12f}D, {0.5 + min(0.5, 2 / coarse):.12f}D)"
    # SQL text, as hundreds of column objects take longer to build than the query to run
    first = values.selectExpr(*[e for i in range(len(cols)) for e in (
        f"count(x{i})", f"percentile_approx(x{i}, {ends}, {coarse})")]).first()
    result: dict[int, float | None] = dict.fromkeys(range(len(cols)))
    open_ = {i: _Bracket(first[2 * i], -math.inf, math.inf, 0, first[2 * i], 2 / coarse) for i in result if first[2 * i]}
    cuts = {i: first[2 * i + 1] for i in open_}

    for _ in range(max_rounds):
        if not open_:
            return {c: result[i] for i, c in enumerate(cols)}
        names = list(open_)
        counts = values.selectExpr(*[e for i in names for e in (
            f"count_if(x{i} < {_number(cuts[i][0])})", f"count_if(x{i} = {_number(cuts[i][0])})",
            f"count_if({_within(i, *cuts[i])})", f"count_if(x{i} = {_number(cuts[i][1])})")]).first()
        for at, i in enumerate(names):
            below, at_low, inside, at_high = counts[4 * at : 4 * at + 4]
            own, (low, high) = open_[i], cuts[i]
            lower, upper = (own.n - 1) // 2, own.n // 2
            if not below <= lower <= upper < below + inside:
                own.margin = 4 * max(own.margin, 1 / accuracy)  # the sketch missed: cut the same bracket less closely
                continue
            # the middle values, where they are ends of the bracket
            middle = [low if rank < below + at_low else high if rank >= below + inside - at_high else None for rank in (lower, upper)]
            if None in middle:
                open_[i] = _Bracket(own.n, low, high, below, inside, margin if inside > accuracy / 4 else 0.0)
            else:
                result[i] = middle[0] if middle[0] == middle[1] else (middle[0] + middle[1]) / 2
                del open_[i]
        if open_:
            sketches = values.selectExpr(*[
                f"percentile_approx(CASE WHEN {_within(i, own.low, own.high)} THEN x{i} END, "
                f"array({', '.join(f'{share:.12f}D' for share in own.shares())}), {accuracy})" for i, own in open_.items()]).first()
            cuts = dict(zip(open_, sketches, strict=True))
    raise RuntimeError(f"median selection did not converge for {[cols[i] for i in open_]}")


def _number(x: float) -> str:
    return f"double('{x!r}')"


def _within(i: int, low: float, high: float) -> str:
    return f"x{i} BETWEEN {_number(low)} AND {_number(high)}"
