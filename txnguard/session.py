"""Session helpers: shared work folders and checkpoint location.

Jobs that must cut lineage (exact global ranking, iterative fits) checkpoint into
the folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting
is absent *and* Spark runs in local mode do we create a private folder, so unit
tests and single-machine runs work without configuration.  On a cluster an unset
checkpoint directory is an error, because a machine-local folder would not be
visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK_SUBDIR = "txnguard-work"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, registering it with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) visible to every executor"
            )
        configured = tempfile.mkdtemp(prefix="txnguard-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint directory for job outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{_WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers (once per application).

    Functions that run Python on executors (``pandas_udf``, ``mapInArrow``,
    ``applyInPandas``) pickle references to this package's modules; the package
    is zipped on the driver and distributed with ``addPyFile``.
    """
    import os
    import shutil

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="txnguard-pyfiles-")
    archive = shutil.make_archive(os.path.join(out_dir, "txnguard"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def spread(df, min_partitions: int | None = None):
    """At least one partition per core before CPU-heavy work or a stage write.

    Small inputs often arrive as one file (one partition) and adaptive execution
    coalesces small shuffles into one partition; per-row NumPy scoring or EM steps
    would then run on a single core.  Frames read from at least as many files (any large
    table) are returned unchanged, so this adds no shuffle at scale.  Only the plan's list
    of files is looked at; nothing runs.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    n = min_partitions or spark.sparkContext.defaultParallelism
    return df.repartition(n) if 0 < len(df.inputFiles()) < n else df


def compile_wide_rows(spark: SparkSession) -> None:
    """Keep the generated code of wide projections within what the JVM compiles.

    Spark joins the expressions of a whole stage in one method, of up to 65,535 bytes unless told
    otherwise, but HotSpot only interprets methods above 8,000.  With that limit, Spark splits the
    code of such stages instead, and rows of dozens of features take a fraction of the time.  The
    setting stays, as results are computed later; another value of the user's is kept.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(name, "65535") == "65535":
        spark.conf.set(name, "8000")
