"""Stage tables that are published only when complete.

A stage location is a folder.  Each write goes to a new version sub-folder; only
after Spark has committed every file is a small marker named after the version
created under ``_published/`` (atomically, by rename).  Version names sort by
time, and readers take the newest published version whose files are committed:

* a reader never sees a half-written stage,
* a run stopped mid-write publishes no marker, so the stage counts as absent
  (or keeps its previous complete version),
* overwriting publishes the new version in one step; the data read back is one
  copy, never two.

Nothing is deleted or replaced: earlier versions stay in place for readers that
still hold them, and a retention job may remove them.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import fs

log = logging.getLogger(__name__)

PUBLISHED = "_published"


def version_name() -> str:
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, location: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of the stage at ``location`` and publish it."""
    spark = df.sparkSession
    loc = location.rstrip("/")
    version = version_name()
    df.write.format(fmt).save(f"{loc}/{version}")
    fs.write_text(spark, f"{loc}/{PUBLISHED}/{version}", version)
    return f"{loc}/{version}"


def publish_folder(spark: SparkSession, location: str, version: str) -> None:
    """Publish ``location/version``, a folder of several tables whose writes have all ended."""
    loc = location.rstrip("/")
    fs.write_text(spark, f"{loc}/{version}/_SUCCESS", version)
    fs.write_text(spark, f"{loc}/{PUBLISHED}/{version}", version)


def current_version(spark: SparkSession, location: str) -> str | None:
    """Path of the published, complete version, or None when the stage is absent."""
    loc = location.rstrip("/")
    for name in reversed(fs.list_files(spark, f"{loc}/{PUBLISHED}")):
        if name.startswith("."):
            continue
        path = f"{loc}/{name}"
        if fs.exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def is_complete(spark: SparkSession, location: str) -> bool:
    return current_version(spark, location) is not None


def read(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    path = current_version(spark, location)
    if path is None:
        raise FileNotFoundError(f"no complete stage at {location}")
    return spark.read.format(fmt).load(path)


def build_or_reuse(
    spark: SparkSession,
    location: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
) -> tuple[DataFrame, bool]:
    """Return the stage at ``location``, building and publishing it when absent.

    ``refresh=True`` forces a rebuild.  Returns ``(stage_rows, built)``.
    """
    if not refresh and is_complete(spark, location):
        log.info("reusing complete stage %s", location)
        return read(spark, location), False
    publish(build(), location)
    log.info("built stage %s", location)
    return read(spark, location), True
