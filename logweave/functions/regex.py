"""Whole-name regex matching and rewriting (Java regex syntax)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _anchored(pattern: str) -> str:
    # \A and \z anchor at the true ends: '$' alone would also accept a
    # trailing line terminator.
    return r"\A(?:" + pattern + r")\z"


def full_match(text: Column, pattern: str) -> Column:
    """True when ``pattern`` matches the whole text (Java ``matches``)."""
    return text.rlike(_anchored(pattern))


def route_topic(topic: Column, pattern: str, replacement: str) -> Column:
    """Rewrite a name through ``replacement`` ($n = group n) on a whole match; else keep it.

    The pattern is anchored at both ends, so there is exactly one match and it
    is replaced once.
    """
    return F.when(full_match(topic, pattern), F.regexp_replace(topic, _anchored(pattern), replacement)).otherwise(
        topic
    )


def first_matching_rule(text: Column, rules: Sequence[tuple[int, str]]) -> Column:
    """Id of the first rule, in list order, whose regex matches the whole text; else null.

    Rules compile to one CASE expression, so evaluation stops at the first hit.
    """
    expr = None
    for rule_id, pattern in rules:
        cond = full_match(text, pattern)
        expr = F.when(cond, F.lit(rule_id)) if expr is None else expr.when(cond, F.lit(rule_id))
    return expr if expr is not None else F.lit(None).cast("int")
