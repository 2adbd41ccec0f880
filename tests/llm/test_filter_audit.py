"""Filter interactions against a plain run of every order, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from logweave.llm.filter_audit import audit_filters

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_by(text: str) -> set[str]:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "D": bool(re.search("[#$%&*|]", text))}
    found["C"] = 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)
    return {k for k, fails in found.items() if fails}


def run_all_orders(rows: list[tuple], labels: dict) -> dict:
    """Every order applied filter by filter."""
    texts = [text or "" for _, text, _ in rows]
    fails = [failed_by(t) | ({"E"} if any(u == t and rows[j][0] < rows[i][0] for j, u in enumerate(texts)) else set()) for i, t in enumerate(texts)]
    parts = {lang or "" for *_, lang in rows}
    out = {}
    for part in parts:
        members = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        shapley: Counter = Counter()
        for order in permutations("ABCDE"):
            alive = set(members)
            for step, f in enumerate(order, 1):
                gone = {i for i in alive if f in fails[i]}
                redundant = sum(f in fails[i] for i in members) - len(gone)
                alive -= gone
                shapley[f] += len(gone)
                marks = [labels.get(rows[i][0], (0, 0)) for i in gone]
                out[part, "".join(order), step] = [
                    len(alive), len(gone), redundant, sum(fails[i] == {f} for i in members), sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks),
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_counts_equal_a_run_of_every_order(spark):
    pick = random.Random(8)
    vocabulary = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(pick.sample(vocabulary, pick.choice([30, 99, 100, 160]))) for _ in range(40)]
    texts += [t.upper() for t in texts[:6]] + [t + " 100%" for t in texts[3:12]] + [t + "\n" + t for t in texts[10:16]] + texts[:14]
    texts += [None, "", " \t\x0b\x0c\r\n", "\N{CJK UNIFIED IDEOGRAPH-6F22}" * 300, " ".join(pick.choices(vocabulary, k=30_000))]
    rows = [(k, text, pick.choice(["en", "fr", None, ""])) for k, text in enumerate(texts)]
    labels = {k: (pick.choice([0, 1, None]), pick.choice([0, 1, None])) for k in range(0, len(rows), 2)}
    docs = spark.createDataFrame([(*r, "clashes", 1) for r in rows], "doc_id long, text string, lang string, digest string, removed int").repartition(3)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in audit_filters(docs, marks).collect()}
    assert got == run_all_orders(rows, labels)


def test_repeated_rows_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (2, "a", "x"), (1, "b", "x"), (None, "c", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(2, 1, 0), (2, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    row = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert [row.kept, row.removed, row.good_lost, row.toxic_lost] == [4, 2, 1, 1]


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], "doc_id long, text string, lang string"), labels).count() == 0
