"""SimHash groups against a plain comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from logweave.llm.components import _lowest
from logweave.llm.fingerprints import close_fingerprints, near_copies


def plain_fingerprint(text: str | None, n: int) -> int:
    text = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = [" ".join(words[k:k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict) -> dict:
    """The smallest key reachable over pairs at most two bits apart."""
    label = {k: k for k in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if x == high else x for k, x in label.items()}
    return label


def made_up_texts() -> list[str | None]:
    pick = random.Random(11)
    vocabulary = ["".join(pick.choices("abcDEfgh\N{LATIN SMALL LETTER E WITH ACUTE}", k=pick.randint(1, 6))) for _ in range(200)]
    long = [" ".join(pick.choices(vocabulary, k=600)) for _ in range(6)]
    near = [text.replace(" ", "\n", 3).replace(text.split()[k], "changed", 1) for text in long for k in (5, 90, 300, 411)]
    short = [" ".join(pick.choices(vocabulary, k=k)) for k in (1, 2, 3, 4, 9)]
    return [*long, *near, *short, *short, None, "", " \t\n", "One  two", "one two", " ".join(pick.choices(vocabulary, k=20_000))]


@pytest.mark.parametrize("n", [3, 5])
def test_groups_equal_those_of_all_pairs(spark, n):
    texts = made_up_texts()
    rows = [(k, text, "clashes") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string").repartition(3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies(docs, n).collect()}
    prints = {k: plain_fingerprint(text, n) for k, text in enumerate(texts)}
    label = groups(prints)
    assert got == {k: (f"{prints[k]:016x}", label[k]) for k in prints}
    assert len(set(label.values())) < len(set(prints.values()))


def test_every_close_pair_is_found_and_no_other(spark):
    pick = random.Random(3)
    bits = {pick.getrandbits(64) for _ in range(12)} | {0, (1 << 64) - 1}
    for x in list(bits):
        for _ in range(12):
            bits.add(x ^ sum({1 << pick.randrange(64) for _ in range(pick.randint(1, 3))}))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    found = close_fingerprints(spark.createDataFrame([(signed(x),) for x in bits], "bits long")).collect()
    expected = {frozenset((signed(a), signed(b))) for a in bits for b in bits if 0 < (a ^ b).bit_count() <= 2}
    assert {frozenset(r) for r in found} == expected


def test_empty_table_and_rows_without_an_id(spark):
    schema = "doc_id long, text string"
    assert near_copies(spark.createDataFrame([], schema)).count() == 0
    rows = near_copies(spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, None)], schema)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (-1, 4), (4, 4)]


def test_no_table_of_fingerprints_goes_through_the_driver(spark):
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(made_up_texts()[:12])], "doc_id long, text string")
    links = spark.createDataFrame([(1, 2), (2, 3)], "u long, v long")
    for frame in (near_copies(docs), close_fingerprints(docs.select(F.col("doc_id").alias("bits"))), _lowest(links)):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()
