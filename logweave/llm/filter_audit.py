"""How text filters interact: what each removes, alone and after others, in every order.

Each filter has its own stored table of the documents that fail it. What a filter removes
after others depends only on which others came before, not on their order. So for each
filter and set of earlier filters, a left-anti join with the tables of the earlier ones
leaves what the filter itself removes, and a left-semi join finds what it would have removed too late.
Any order of the filters is then read off these counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.staging import written

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
MARKS = "[#$%&*|]"

DOCUMENT = ["doc_id", "digest"]  # a repeated id with another text is another document


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that judge one text: whether it fails for length (A), repeated words (B), capitals (C) or marks (D)."""
    words = F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    # The words are bound to a variable, so that the text is split once.
    judged = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("n_distinct")))[0]
    return {
        "A": judged["n"] < MIN_WORDS,
        "B": F.lit(100) * judged["n_distinct"] < F.lit(MIN_DISTINCT_PERCENT) * judged["n"],
        "C": F.lit(100) * capitals > F.lit(MAX_CAPITAL_PERCENT) * F.length(text),
        "D": text.rlike(MARKS),
    }


def store_failures(docs: DataFrame, part: str = "lang") -> tuple[DataFrame, DataFrame]:
    """One stored table of failing documents per filter, and the number of documents (``total``) per part.

    The tables are the folders of one table with the column ``filter``; each row has
    the document, its ``part`` and nothing of its text. Filter E fails texts that a smaller ``doc_id`` has too.
    """
    text = F.coalesce("text", F.lit(""))
    judged = written(
        docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), text.alias("text")).select(
            "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
            F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in text_failures(F.col("text")).items()])).alias("failed"),
        ),
        "judged_texts",
    )
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    is_first = judged["doc_id"].eqNullSafe(first["first_id"]) & (judged["digest"] == first["digest"])
    later = judged.join(first, is_first, "left_anti").select(*DOCUMENT, "part", F.lit("E").alias("filter"))
    failures = judged.select(*DOCUMENT, "part", F.explode("failed").alias("filter")).unionByName(later)
    return written(failures, "failing_documents", by="filter"), judged.groupBy("part").agg(F.count("*").alias("total"))


def _bit(name: Column, filters: str) -> Column:
    """The place of a filter in a set of filters kept as the bits of a number."""
    return F.call_function("shiftleft", F.lit(1), F.instr(F.lit(filters), name) - 1)


def removals(failures: DataFrame, labels: DataFrame, filters: str) -> DataFrame:
    """Per part, filter and set of ``earlier`` filters: documents removed, already gone, and removed labels.

    ``earlier`` has one bit for each filter in the order of ``filters``.
    """
    labels = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failing = failures.withColumn("bit", _bit(F.col("filter"), filters)).join(labels, "doc_id", "left")
    subsets = F.filter(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1)), lambda s: s.bitwiseAND(F.col("bit")) == 0)
    after = failing.select("*", F.explode(subsets).alias("earlier")).alias("after")
    before = failures.select(*DOCUMENT, _bit(F.col("filter"), filters).alias("bit")).alias("before")
    gone = (
        F.col("after.doc_id").eqNullSafe(F.col("before.doc_id")) & (F.col("after.digest") == F.col("before.digest"))
        & (F.col("after.earlier").bitwiseAND(F.col("before.bit")) != 0)
    )
    keys = ["part", "filter", "earlier"]
    removed = after.join(before, gone, "left_anti").groupBy(*keys).agg(
        F.count("*").alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost"), F.lit(0).cast("long").alias("redundant"),
    )
    redundant = after.join(before, gone, "left_semi").groupBy(*keys).agg(F.count("*").alias("redundant"))
    counts = ["removed", "good_lost", "toxic_lost", "redundant"]
    both = removed.unionByName(redundant, allowMissingColumns=True)
    return both.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", filters: str = "ABCDE") -> DataFrame:
    """Counts for every part, order of ``filters`` and step in it.

    ``docs`` needs ``doc_id``, ``text`` and the column ``part``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. Other columns are not read. A null text is empty, a null part is
    the empty string. Repeated rows count each; of rows with equal texts, those without
    ``doc_id`` count as after the others, and all rows that share the smallest ``doc_id`` as first. Repeated labels
    count as one that has every mark of theirs. An empty table gives no rows.

    Returns ``part``, ``filter_order``, ``step`` and, for the filter at that step: documents ``kept`` after
    it, ``removed`` by it, ``redundant`` (removed before, though failing it), ``unique_fails`` (failing nothing
    else), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, its removals summed over all orders.
    """
    failures, totals = store_failures(docs, part)
    counted = written(removals(failures.where(F.col("filter").isin(*filters)), labels, filters), "filter_removals")

    every = (1 << len(filters)) - 1
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    grid = totals.select("part", "total", F.explode(orders).alias("filter_order"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    grid = grid.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    earlier = sum((F.when(F.instr("filter_order", f) < F.col("step"), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    alone = counted.where(F.col("earlier") == every - _bit(F.col("filter"), filters)).select("part", "filter", F.col("removed").alias("unique_fails"))
    # How often a filter comes right after a given set: the orders of those before times those after it.
    size, n = F.bit_count("earlier"), len(filters)
    share = counted.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.factorial(size) * F.factorial(n - 1 - size)).alias("shapley"))
    steps = grid.withColumn("earlier", earlier).join(counted, ["part", "filter", "earlier"], "left")
    steps = steps.join(alone, ["part", "filter"], "left").join(share, ["part", "filter"], "left")
    counts = ["removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    steps = steps.select("part", "filter_order", "step", "total", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    by_step = steps.groupBy("part", "filter_order").agg(F.first("total").alias("total"), F.sort_array(F.collect_list(F.struct("step", *counts))).alias("steps"))
    kept = lambda upto: F.col("total") - F.aggregate(F.slice("steps", 1, upto["step"]), F.lit(0).cast("long"), lambda sum_, s: sum_ + s["removed"])
    out = by_step.select("part", "filter_order", F.explode(F.transform("steps", lambda s: F.struct(kept(s).alias("kept"), s.alias("at")))).alias("s"))
    return out.select("part", "filter_order", F.col("s.at.step").alias("step"), "s.kept", *[F.col(f"s.at.{c}").alias(c) for c in counts])


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The five text filters over all documents, per language, in all 120 orders."""
    return audit_filters(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
