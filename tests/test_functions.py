"""Column functions: topic routing, rule matching, Murmur2 placement, strict integers, headers."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixtures import murmur2_model
from logweave.functions.headers import last_header
from logweave.functions.integers import int64_or_null
from logweave.functions.json import is_delete_payload, is_json_object, json_field_integer_text, json_field_is_null, json_field_present, parse_payload
from logweave.functions.murmur import kafka_partition, murmur2
from logweave.functions.regex import first_matching_rule, full_match, route_topic
from logweave.plans.messages import BUILTIN_RULES
from logweave.session import configure


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_route_whole_name_match(spark):
    cases = [
        ("oltp.tableA.avro", r"oltp\.(.*)\.(.*)", "$1", "tableA"),
        ("cdc.qa2.sqlserver.qa2_tlv_oltp2.online.dbo.CCC", r"cdc.(.*).sqlserver.qa2_tlv_oltp2\.(.*)\.(.*)\.(.*)",
         "tlv.$1.$2.$3.$4", "tlv.qa2.online.dbo.CCC"),
        ("oltp.a.b.avro", r"oltp\.(.*)\.(.*)", "$1", "a.b"),
        ("xoltp.a.b", r"oltp\.(.*)\.(.*)", "$1", "xoltp.a.b"),
        ("abc", r"(.*)", "p.$1", "p.abc"),
    ]
    for topic, pattern, repl, expected in cases:
        assert _one(spark, [topic], lambda c: route_topic(c, pattern, repl)) == [expected], topic


def test_full_match_rejects_trailing_newline(spark):
    got = _one(spark, ["casa", "casa\n", "una casa grande", "CASA"], lambda c: full_match(c, r"^.*casa.*$"))
    assert got == [True, False, True, False]


def test_first_rule_in_list_order(spark):
    # Sentences made up for the test.
    values = ["Esto esto es una casa", "Esto esto va a hacer nada", "Y este para kafka", "Foo",
              "kafka en casa", "CASA", "casa\n", None]
    got = _one(spark, values, lambda c: first_matching_rule(c, BUILTIN_RULES))
    assert got == [1, None, 2, None, 1, None, None, None]


def test_murmur2_matches_known_values(spark):
    got = _one(spark, ["1", "2", "this-is-no-key"], murmur2)
    assert got == [-1993445489, 648968168, -2051466696]
    assert _one(spark, ["1", "2", "this-is-no-key"], lambda c: kafka_partition(c, 3)) == [0, 2, 2]


def test_murmur2_against_python_model(spark):
    keys = ["", "a", "ab", "abc", "abcd", "dev-000000", "ñandú", "キー", "x" * 41]
    assert _one(spark, keys, murmur2) == [murmur2_model(k.encode()) for k in keys]


def test_int64_text_is_strict(spark):
    values = ["5", "-7", "+3", " 5", "1.5", "N/A", "", None, "9223372036854775807", "9223372036854775808",
              "4119999999999990000"]
    got = _one(spark, values, int64_or_null)
    assert got == [5, -7, 3, None, None, None, None, None, 9223372036854775807, None, 4119999999999990000]


def test_last_header_wins(spark):
    df = spark.createDataFrame(
        [([("__source_table", b"A"), ("__source_table", b"B"), ("__source_db", b"db")],), ([],)],
        "headers array<struct<key:string,value:binary>>",
    )
    got = [r[0] for r in df.select(last_header("headers", "__source_table")).collect()]
    assert got == ["B", None]


def test_only_one_whole_json_object_counts(spark):
    configure(spark)
    # Payloads made up for the test, most of them malformed on purpose.
    values = ['{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1,"a":2}', "[1]", "", "{", None]
    assert _one(spark, values, is_json_object) == [True, True, False, False, False, True, False, False, False, False]
    assert _one(spark, ['{"__op":"d"}', '{"__op":"d"} trailing'], is_delete_payload) == [True, False]


def test_json_members_by_any_name(spark):
    configure(spark)
    ids = ['{"id":5}', '{"id":"-7"}', '{"id":5.0}', '{"id":5e0}', '{"id":true}', '{"id":null}', "{}"]
    assert _one(spark, ids, lambda c: json_field_integer_text(parse_payload(c), "id")) == ["5", "-7", None, None, None, None, None]
    for name in ("it's", "it's \\\"it\\\""):
        key = name.replace('\\"', '"')
        texts = ['{"%s":12}' % name, '{"%s":null}' % name, '{"its":1}']
        assert _one(spark, texts, lambda c: json_field_integer_text(parse_payload(c), F.lit(key))) == ["12", None, None]
        assert _one(spark, texts, lambda c: json_field_present(parse_payload(c), F.lit(key))) == [True, True, False]
        assert _one(spark, texts, lambda c: json_field_is_null(parse_payload(c), F.lit(key)))[:2] == [False, True]
