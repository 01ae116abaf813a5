"""Reading the input tables.

Every input is a Parquet table named ``<data_dir>/<name>.parquet``.  Reads are lazy:
Catalyst prunes columns and pushes filters into the scan, so callers should select
what they need as early as they like without paying for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYMENTS = "payments"
IDENTITIES = "identities"
NEW_PAYMENTS = "new_payments"
NEW_IDENTITIES = "new_identities"
DETECTOR_SCORES = "detector_scores"
WEIGHT_SETTINGS = "weight_settings"
CSV_LINES = "csv_lines"

KEY = "txn_id"
LABEL = "is_fraud"
TIME = "txn_dt"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating column; NULL is the only missing marker."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)
