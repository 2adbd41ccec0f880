"""Keying messages by a rule table that changes while messages arrive.

The changelog of the rules becomes one expression: a branch for every version of every
rule, open only for messages that arrived while that version was in force. The first
branch that matches decides, so a message is never shuffled or joined, and later changes
of a rule cannot reach it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.global_table import changelog_versions

# Most rule versions that one expression holds; a larger changelog is refused, not cut.
MAX_VERSIONS = 5_000


class RuleVersion(NamedTuple):
    """A rule's pattern while in force: from ``since`` (included) to ``until`` (excluded), in microseconds; None is open."""

    rule_id: int
    pattern: str
    whole: str
    since: int
    until: int | None


def whole_text_regex(spark: SparkSession, pattern: str) -> str | None:
    """A Java regex that finds ``pattern`` only as the whole text; None if it is no valid regex.

    A comment or quotation that the pattern leaves open is closed first.
    """

    def valid(regex: str) -> bool:
        try:
            spark.sparkContext._jvm.java.util.regex.Pattern.compile(regex)
            return True
        except (Py4JJavaError, IllegalArgumentException):
            return False

    wholes = (r"\A(?:" + pattern + closing + r")\z" for closing in ("", r"\E", "\n"))
    return next(filter(valid, wholes), None) if valid(pattern) else None


def rule_versions(changes: DataFrame, rule_id: str = "rule_id", pattern: str = "pattern") -> list[RuleVersion]:
    """Every version of every rule that was ever in force and is a valid regex, by ascending rule id.

    ``changes`` is the rules' changelog; its last row at or before a time counts, and a null
    pattern removes the rule. Each pattern is checked once. An invalid one matches nothing until the
    rule's next row.
    """
    versions = changelog_versions(changes, [rule_id])
    lasting = F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    rows = versions.where(F.col(pattern).isNotNull() & F.col(rule_id).isNotNull() & lasting).select(
        rule_id, pattern, F.unix_micros("valid_from").alias("since"), F.unix_micros("valid_to").alias("until")
    ).limit(MAX_VERSIONS + 1).collect()
    if len(rows) > MAX_VERSIONS:
        raise ValueError(f"the rule changelog has more than {MAX_VERSIONS} versions")
    regexes = {text: whole_text_regex(changes.sparkSession, text) for text in {r[pattern] for r in rows}}
    found = [RuleVersion(r[rule_id], r[pattern], regexes[r[pattern]], r["since"], r["until"]) for r in rows if regexes[r[pattern]] is not None]
    return sorted(found, key=lambda v: (v.rule_id, v.since))


def rule_in_force(text: Column, arrived: Column, versions: Sequence[RuleVersion]) -> Column:
    """``struct<rule_id, pattern>`` of the first rule in force at ``arrived`` that matches the whole text, else null."""
    at, none = F.unix_micros(arrived), F.lit(None).cast("struct<rule_id:bigint,pattern:string>")
    found = None
    for v in versions:
        in_force = (at >= F.lit(v.since)) if v.until is None else at.between(F.lit(v.since), F.lit(v.until - 1))
        rule = F.struct(F.lit(v.rule_id).cast("bigint").alias("rule_id"), F.lit(v.pattern).alias("pattern"))
        found = (F if found is None else found).when(in_force & text.rlike(v.whole), rule)
    return none if found is None else found.otherwise(none)
