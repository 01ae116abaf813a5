"""Tables that arrive as comma-separated files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .csv_text import MISSING_TOKENS


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all files under ``path``, with the columns and types of ``schema``.

    Quoted text may hold commas, doubled quotes and line breaks; spaces are kept.  A field that
    is empty or a missing-value token is NULL.  As records may span lines, a file is read by one
    task: deliver large tables as many files.
    """
    text = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"',
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    absent = [f.name for f in schema if f.name not in text.columns]
    if absent:
        raise ValueError(f"files at {path} lack columns: {', '.join(absent)}")
    return text.select(*[
        F.when(~F.col(f.name).isin(*MISSING_TOKENS), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema])
