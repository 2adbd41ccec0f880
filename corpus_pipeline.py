"""From raw documents to packed training sequences, one stage at a time.

Each stage takes the documents that the stage before it kept, and returns them
with the columns of the documents table. The last one returns token pieces with
their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm.packing import pack_kept
from logweave.llm.quality import keep_quality
from logweave.llm.repeats import cut_repeats
from logweave.llm.similar_sets import keep_one_of_each
from logweave.llm.staging import written
from logweave.llm.toxicity import drop_toxic

STAGES = [
    ("quality rules", keep_quality),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("packing", pack_kept),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
