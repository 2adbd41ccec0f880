"""Main text of web pages, block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logweave.llm.block_labeller import Labeller, features, label, train
from logweave.llm.example_pages import example_pages
from logweave.llm.html_blocks import blocks

TRAINING_PAGES = 400
PAGES_AT_ONCE = 128


def extract_main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """``text`` and ``n_chars`` of the blocks labelled as main text, joined by line feeds in page order.

    One row per row of ``pages`` (``page_id``, ``url``, ``html``). A null or
    empty page, or one without main text, has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, PAGES_AT_ONCE) for k in range(0, batch.num_rows, PAGES_AT_ONCE)):
                found = [blocks(html or "") for html in part.column("html").to_pylist()]
                sizes = np.array([len(x) for x in found])
                main = label(labeller, features([block for page in found for block in page]), sizes) >= 0.5
                ends = np.cumsum(sizes)
                texts = ["\n".join(b.text for b, keep in zip(page, main[end - len(page):end]) if keep) for page, end in zip(found, ends)]
                yield pa.record_batch({
                    "page_id": part.column("page_id").cast(pa.int64()), "url": part.column("url").cast(pa.string()),
                    "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(x) for x in texts], pa.int64()),
                })

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"), train(example_pages(TRAINING_PAGES)))
