"""Tables kept as numbered versions, each complete once its write has ended.

A version is the folder ``version=<n>``. A failed run leaves one without the writer's
success mark; readers pass over it and the next run replaces it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all complete versions under ``path``, ascending."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    versions = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)
