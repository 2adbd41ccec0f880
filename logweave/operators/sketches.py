"""Approximate answers with stated error, for profiling large logs cheaply."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, support: float) -> DataFrame:
    """Keys carrying at least ``support`` of all rows, with their counts, without counting every key.

    A frequent-items sketch over all rows proposes candidates. It tracks a hundred times as many keys as can
    reach the support, so its error is a few hundredths of the support and each such key is among the
    largest ``2 / support`` it reports. Only those are counted exactly. Null keys count as rows, not as
    a key. Output: key, est_count, share.
    """
    most = int(2 / support) + 1
    sketch = F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(min(1_000_000, int(100 / support))))
    total, top = df.agg(F.count(F.lit(1)), sketch).first()
    candidates = df.sparkSession.createDataFrame([(r["item"],) for r in top or [] if r["item"] is not None], df.select(key).schema)
    counted = df.join(F.broadcast(candidates), key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("est_count"))
    return counted.where(F.col("est_count") >= F.lit(support * total)).select(
        key, "est_count", (F.col("est_count") / F.lit(total)).alias("share")
    )


def approx_quantiles(values: Column, quantiles: Sequence[float], accuracy: int = 1000) -> Column:
    """Array of approximate quantiles; each is an actual value whose rank is within n / accuracy of q * n."""
    return F.percentile_approx(values, list(quantiles), accuracy)
