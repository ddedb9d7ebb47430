"""Session construction and the shared work folder.

Jobs that write intermediate or output tables need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir`` (or
set with ``SparkContext.setCheckpointDir``).  Only when Spark runs in local
mode, where driver and executors share one machine, do we fall back to a fresh
temporary folder.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reelcraft", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for lineage cuts and job outputs, read from the session.

    Raises on a cluster where no checkpoint folder is configured, because a
    machine-local folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelcraft-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs with pandas UDFs or ``mapInPandas`` run our functions on executors.
    When the package is not installed there, a zip of it is added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="reelcraft-pkg-"), "reelcraft.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df):
    """Reliably checkpoint ``df`` into the shared folder and cut its lineage.

    Used where a result is read more than once, or where a job overwrites the
    very table it read from.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and stored blocks of results that nothing refers to any more.

    It does so after a garbage collection in its driver process, which may not come by itself for
    half an hour; jobs that fit one model after another would fill the disks by then."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
