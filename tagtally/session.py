"""Spark session defaults and the shared working folder for written outputs."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

#: Session settings the jobs are tuned for: adaptive execution (partition coalescing and skew-join
#: splitting), UTC timestamps and Arrow transfer for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "tagtally",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF`, overridden by ``conf``.

    The package is shipped to the executors, see :func:`ship_package`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, which run some of its functions in Python.

    Needed where it is not installed on every machine; a second call for a session does nothing.
    """
    package, name = Path(__file__).parent, "tagtally.zip"
    if name not in spark.sparkContext._python_includes:
        folder = tempfile.mkdtemp(prefix="tagtally-package-")
        spark.sparkContext.addPyFile(shutil.make_archive(f"{folder}/tagtally", "zip", package.parent, package.name))


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context). Only a
    local-mode session without one gets a fresh temporary folder, which is then also registered as
    its checkpoint folder; on a cluster an unset folder is an error, since a machine-local path is
    not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tagtally-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`shared_root` for the outputs of one job run."""
    return f"{shared_root(spark)}/tagtally/{name}-{uuid.uuid4().hex[:12]}"
