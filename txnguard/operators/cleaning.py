"""Column roles, type narrowing and gap filling.

* ``column_roles``: numeric / categorical / other, from declared types only.
* ``narrow_types``: double -> float; bigint -> int when its whole-table range fits,
  bigint with gaps -> float; one aggregate decides every integer column.
* ``fill_numeric``: NaN counts as missing; gaps take a stored per-column value
  (the exact median by default).  Integer columns with gaps are widened first so a
  half-way median survives.
* ``fill_categorical``: string gaps become a constant token.

All of these are single projections, so Catalyst fuses them into one stage and
keeps them inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import quantiles

INT32_MIN = -(2**31)
INT32_MAX_EXCLUSIVE = 2**31
MISSING_TOKEN = "missing"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType, T.DecimalType)


def role_of(dtype: T.DataType) -> str:
    if isinstance(dtype, _INTEGRAL + _FLOATING):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "categorical"
    return "other"


def column_roles(df: DataFrame) -> list[tuple[str, int, str]]:
    """(column, 1-based position, role) for every column, from the declared schema."""
    return [(f.name, i + 1, role_of(f.dataType)) for i, f in enumerate(df.schema.fields)]


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [c for c, _, r in column_roles(df) if r == "numeric" and c not in exclude]


def categorical_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [c for c, _, r in column_roles(df) if r == "categorical" and c not in exclude]


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def missing(col: str, dtype: T.DataType):
    """Null, or NaN for floating columns."""
    c = F.col(col)
    return (c.isNull() | F.isnan(c)) if _is_floating(dtype) else c.isNull()


def integer_ranges(df: DataFrame, cols: list[str] | None = None) -> list[dict]:
    """min, max and null count of every bigint column, in one aggregate."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.LongType)]
    if not cols:
        return []
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"{c}__nulls")]
    row = df.agg(*aggs).collect()[0]
    out = []
    for c in cols:
        mn, mx, nulls = row[f"{c}__min"], row[f"{c}__max"], int(row[f"{c}__nulls"] or 0)
        if nulls > 0:
            new_type = "float"
        elif mn is not None and mn >= INT32_MIN and mx < INT32_MAX_EXCLUSIVE:
            new_type = "int"
        else:
            new_type = "bigint"
        out.append({"column_name": c, "min_value": mn, "max_value": mx, "null_count": nulls, "new_type": new_type})
    return out


@dataclass
class NarrowingPlan:
    """Target type per column, decided from whole-table statistics."""

    casts: dict[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.select(*[
            F.col(c).cast(self.casts[c]).alias(c) if c in self.casts else F.col(c)
            for c in df.columns
        ])


def plan_narrowing(df: DataFrame) -> NarrowingPlan:
    """double -> float; bigint -> int / float / bigint by range and gaps."""
    casts: dict[str, str] = {}
    longs = [f.name for f in df.schema.fields if isinstance(f.dataType, T.LongType)]
    for info in integer_ranges(df, longs):
        if info["new_type"] != "bigint":
            casts[info["column_name"]] = info["new_type"]
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            casts[f.name] = "float"
    return NarrowingPlan(casts)


def downcast_floats(df: DataFrame) -> DataFrame:
    """Every double becomes float (nearest, ties to even); overflow gives infinity."""
    return df.select(*[
        F.col(f.name).cast("float").alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ])


@dataclass
class FillValues:
    """Per-column fill values for numeric gaps, and the type each column ends up with."""

    values: dict[str, float | None]
    types: dict[str, str]

    def apply(self, df: DataFrame) -> DataFrame:
        exprs = []
        schema = {f.name: f.dataType for f in df.schema.fields}
        for c in df.columns:
            if c not in self.values:
                exprs.append(F.col(c))
                continue
            target = self.types.get(c, schema[c].simpleString())
            value = self.values[c]
            col = F.col(c).cast(target)
            if target in ("float", "double"):
                col = F.nanvl(col, F.lit(None).cast(target))
            fill = F.lit(value).cast(target) if value is not None else F.lit(None).cast(target)
            exprs.append(F.coalesce(col, fill).alias(c))
        return df.select(*exprs)


def fit_fill_values(df: DataFrame, cols: list[str], method: str = "exact") -> FillValues:
    """Median of each numeric column; integer columns with gaps are widened to double."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    if method == "exact":
        meds = quantiles.exact_medians(df, cols)
    elif method == "approx":
        meds = quantiles.approx_medians(df, cols)
    else:
        raise ValueError(f"unknown median method {method!r}")
    ints = [c for c in cols if isinstance(schema[c], _INTEGRAL)]
    null_counts = {}
    if ints:
        row = df.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(c) for c in ints]).collect()[0]
        null_counts = {c: int(row[c] or 0) for c in ints}
    types = {}
    for c in cols:
        dt = schema[c]
        if isinstance(dt, _INTEGRAL):
            types[c] = "double" if null_counts.get(c, 0) > 0 else dt.simpleString()
        else:
            types[c] = dt.simpleString()
    return FillValues(values=meds, types=types)


def fill_categorical(df: DataFrame, cols: list[str] | None = None, token: str = MISSING_TOKEN) -> DataFrame:
    """Nulls in string columns become ``token``; all other values stay exactly as they are."""
    if cols is None:
        cols = categorical_columns(df)
    cset = set(cols)
    return df.select(*[F.coalesce(F.col(c), F.lit(token)).alias(c) if c in cset else F.col(c) for c in df.columns])
