"""Running aggregates in arrival order that stay parallel on hot keys.

A running max (stream time), running count or running "last non-null value"
(as-of lookup) is a window over a key ordered by arrival. Done naively, one
key's whole history lands in one task: a log partition, a hot card id, or the
whole table when the clock is global. ``prefix_scan`` instead splits every key
into buckets of a column that rises with the order (an offset chunk or a time
bucket):

1. a window inside each (key, bucket) gives the local running value;
2. a per-(key, bucket) summary -- at most one row per bucket -- is scanned
   per key to give the carry-in from all earlier buckets;
3. the carry is joined back on (key, bucket) and combined.

Step 1 shuffles the rows once; the summary is small, and the join back reuses
the rows' partitioning, so only the summary moves again.

Where most keys have about one row in a bucket, the summary is as large as the
rows. ``previous_value`` finds the value of the row before without a summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOW = ("max", "min", "sum", "last")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column,
    how: str,
    out: str,
    inclusive: bool = True,
    drop_null: bool = False,
) -> DataFrame:
    """Add column ``out``: the running ``how`` of ``value`` over rows of the same key up to this one.

    ``order`` must be a total order within a key and ``bucket`` must not
    decrease along it. ``inclusive=False`` covers strictly earlier rows only.
    ``how`` is ``max``, ``min``, ``sum`` or ``last`` (latest non-null value).
    ``drop_null`` leaves out rows without a value; for the ``last`` of strictly
    earlier rows this needs no summary and no join.
    """
    if how not in _HOW:
        raise ValueError(f"how must be one of {_HOW}")
    keys = list(keys)
    if drop_null:
        if how == "last" and not inclusive:
            return previous_value(df, keys, order, bucket, value, out)
        df = df.where(value.isNotNull())
    order_cols = [_as_col(c) for c in order]
    order_struct = F.struct(*order_cols)
    d = df.withColumn("_ps_b", bucket).withColumn("_ps_v", value)

    local_w = Window.partitionBy(*keys, "_ps_b").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    local = {
        "max": F.max("_ps_v"),
        "min": F.min("_ps_v"),
        "sum": F.sum("_ps_v"),
        "last": F.last("_ps_v", ignorenulls=True),
    }[how].over(local_w)
    d = d.withColumn("_ps_local", local)

    total = {
        "max": F.max("_ps_v"),
        "min": F.min("_ps_v"),
        "sum": F.sum("_ps_v"),
        "last": F.max_by("_ps_v", F.when(F.col("_ps_v").isNotNull(), order_struct)),
    }[how]
    summary = d.groupBy(*keys, "_ps_b").agg(total.alias("_ps_t"))
    carry_w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_ps_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_fn = {
        "max": F.max("_ps_t"),
        "min": F.min("_ps_t"),
        "sum": F.sum("_ps_t"),
        "last": F.last("_ps_t", ignorenulls=True),
    }[how]
    carry = summary.select(
        *[F.col(k).alias(f"_ps_k{i}") for i, k in enumerate(keys)],
        F.col("_ps_b").alias("_ps_cb"),
        carry_fn.over(carry_w).alias("_ps_carry"),
    )
    cond = [d["_ps_b"] == carry["_ps_cb"]] + [d[k].eqNullSafe(carry[f"_ps_k{i}"]) for i, k in enumerate(keys)]
    joined = d.join(carry, on=cond, how="left")

    if how == "max":
        combined = F.greatest("_ps_local", "_ps_carry")
    elif how == "min":
        combined = F.least("_ps_local", "_ps_carry")
    elif how == "sum":
        combined = F.coalesce(F.col("_ps_local"), F.lit(0)) + F.coalesce(F.col("_ps_carry"), F.lit(0))
    else:
        combined = F.coalesce("_ps_local", "_ps_carry")
    drop = ["_ps_b", "_ps_v", "_ps_local", "_ps_cb", "_ps_carry"] + [f"_ps_k{i}" for i in range(len(keys))]
    return joined.withColumn(out, combined).drop(*drop)


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column, value: Column, out: str) -> DataFrame:
    """Rows with a value, and as ``out`` the value before it in the same key, null for the first.

    Inside a bucket the row before is at hand. Only a bucket's first row looks further back; it also carries the
    bucket's last value for the next one. So the second window has one row per bucket of a key. All
    other rows stay apart by bucket, and a busy key is no single task.
    """
    in_bucket = Window.partitionBy(*keys, "_ps_b").orderBy(*[_as_col(c) for c in order])
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = df.withColumn("_ps_b", bucket).select(
        "*",
        F.last(value, ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_ps_local"),
        F.last(value, ignorenulls=True).over(whole).alias("_ps_last"),
        F.count(value).over(whole).alias("_ps_n"),
    ).where(value.isNotNull())
    first = F.col("_ps_local").isNull()
    d = d.withColumn("_ps_last", F.when(first & (F.col("_ps_n") > 1), F.col("_ps_last")))  # a single row's own value is the last
    d = d.withColumn("_ps_first", first).withColumn("_ps_apart", F.when(~first, F.col("_ps_b"))).drop("_ps_n")
    firsts = Window.partitionBy(*keys, "_ps_first", "_ps_apart").orderBy("_ps_b")
    before = F.lag(F.coalesce(F.col("_ps_last"), value)).over(firsts)
    return d.withColumn(out, F.coalesce("_ps_local", before)).drop("_ps_b", "_ps_local", "_ps_last", "_ps_first", "_ps_apart")


def offset_bucket(offset: Column | str, chunk: int) -> Column:
    """Bucket of a log offset: consecutive chunks of ``chunk`` offsets."""
    return F.floor(_as_col(offset) / F.lit(chunk))


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Bucket of a timestamp: epoch-aligned spans of ``seconds``."""
    return F.floor(F.unix_micros(_as_col(ts)) / F.lit(seconds * 1_000_000))

