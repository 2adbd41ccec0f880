"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for window bounds and day
# truncation, adaptive execution for skewed keys and partition coalescing.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",  # JSON objects may repeat a member; the last one counts
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings jobs depend on to a session (idempotent)."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written intermediate tables.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already set
    on the context). A local session without either works under its warehouse
    folder. A cluster session without either is refused, since no folder that
    all executors share is known.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh path for one run of one job, under the checkpoint root; Spark's writers create it."""
    return f"{checkpoint_root(spark)}/logweave/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Stateful stream processors run in Python workers; the package is
    zipped on the driver and added to the application's Python path.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="logweave-package-")) / "logweave.zip"  # Spark copies it to the executors
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in pkg.rglob("*.py"):
            zf.write(f, f"logweave/{f.relative_to(pkg)}")
    sc.addPyFile(str(target))
    # Runners of stateful stream processors take their path from the
    # function environment rather than from added files.
    current = sc.environment.get("PYTHONPATH", "")
    sc.environment["PYTHONPATH"] = str(target) + (os.pathsep + current if current else "")
    _SHIPPED.add(app)
