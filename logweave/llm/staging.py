"""Intermediate tables written where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweave.session import run_dir


def written(frame: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back; ``by`` gives each of its values a folder.

    Later jobs then start from the files: a lost executor costs no recomputation,
    and values that depend on task order stay as they were first computed.
    """
    path = run_dir(frame.sparkSession, name)
    writer = frame.write.partitionBy(by) if by else frame.write
    writer.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
