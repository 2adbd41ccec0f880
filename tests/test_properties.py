"""Routing, rule matching and strict integer parsing against Python models on random input."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions.integers import int64_or_null
from logweave.functions.regex import first_matching_rule, route_topic
from logweave.plans.messages import BUILTIN_RULES

# Alphabets that make matches and near misses likely: dots, rule words, newlines.
TOPICS = st.lists(st.text(alphabet="oltp.avcdA1_", min_size=0, max_size=16), min_size=1, max_size=40)
MESSAGES = st.lists(
    st.lists(st.sampled_from(["casa", "kafka", "CASA", "cas", "a", " ", "\n", "ñ", "🙂", "x"]), max_size=8).map("".join),
    min_size=1, max_size=40,
)


def _column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


@settings(max_examples=15, deadline=None)
@given(TOPICS)
def test_route_equals_full_match_then_first_replacement(spark, topics):
    pattern, replacement = r"oltp\.(.*)\.(.*)", "$1"
    got = [r[0] for r in _column(spark, topics).select(route_topic(F.col("x"), pattern, replacement)).collect()]
    expected = [re.sub(pattern, r"\1", t, count=1) if re.fullmatch(pattern, t) else t for t in topics]
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(MESSAGES)
def test_first_rule_equals_python_full_match_in_list_order(spark, messages):
    got = [r[0] for r in _column(spark, messages).select(first_matching_rule(F.col("x"), BUILTIN_RULES)).collect()]
    expected = [next((rid for rid, rx in BUILTIN_RULES if re.fullmatch(rx, m)), None) for m in messages]
    assert got == expected


NUMBERS = st.lists(
    st.one_of(
        st.integers(min_value=-(2**64), max_value=2**64).map(str),
        st.lists(st.sampled_from(["+", "-", "0", "1", "9", " ", ".", "e", "N/A", "٣"]), max_size=6).map("".join),
    ),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(NUMBERS)
def test_int64_parsing_is_strict_and_exact(spark, texts):
    def model(t: str):
        if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
            return None
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None

    got = [r[0] for r in _column(spark, texts).select(int64_or_null(F.col("x"))).collect()]
    assert got == [model(t) for t in texts]
