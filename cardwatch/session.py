"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, adaptive execution with skew
# splitting for joins on hot keys, and Arrow for the few pandas stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cardwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Calendar features and day buckets are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stores and saved models.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh private folder, so that tests can run.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="cardwatch-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work folder."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, *parts)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches, on whatever file system the path names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def run_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the work folder for one run."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()
# Folds train on several threads; a second zip under the same name would be refused.
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors' Python workers.

    Where the package is installed on every node this is unnecessary, but
    harmless: a zip of the package is added once per application with
    ``addPyFile``.
    """
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    with _SHIPPING:
        if app in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        target = run_path(spark, "package")
        os.makedirs(target, exist_ok=True)
        archive = shutil.make_archive(os.path.join(target, "cardwatch"), "zip", os.path.dirname(pkg_dir), "cardwatch")
        sc.addPyFile(archive)
        _SHIPPED.add(app)
