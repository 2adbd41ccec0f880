"""Join patterns: dead-letter join of requests and replies, and the three-stream enrichment chain."""

from __future__ import annotations

from fixtures import at
from logweave.operators.broadcast import broadcast_if_small
from logweave.plans.payments import enrich_transactions

SIDE = "topic string, record_key string, payload string, partition_id int, log_offset long, event_ts timestamp"


def _side(spark, topic, rows):
    return spark.createDataFrame([(topic, k, p, 0, i, at(ms)) for i, (k, p, ms) in enumerate(rows)], SIDE)


# Names and phrases made up for the test.
LEFT = [("foo-key", "Luke Skywalker", 0), ("bar-key", "Anakin Skywalker", 1)]


PAY = ("record_key long, transaction_id long, card_id long, user_id string, purchase_id long, store_id int, "
       "partition_id int, log_offset long, event_ts timestamp, ingest_ts timestamp")
CARD = ("record_key long, card_id long, owner string, code string, token int, "
        "partition_id int, log_offset long, event_ts timestamp, ingest_ts timestamp")
STORE = "record_key int, store_id int, name string, partition_id int, log_offset long, event_ts timestamp, ingest_ts timestamp"


def _enrich(spark, arrivals):
    """``arrivals``: ("tx", id, ms) / ("card", ms) / ("store", ms), in arrival order; card 1 and store 1."""
    pays, cards, stores = [], [], []
    for i, a in enumerate(arrivals):
        if a[0] == "tx":
            pays.append((a[1], a[1], 1, "", 1, 1, 0, i, at(a[2]), at(a[2])))
        elif a[0] == "card":
            cards.append((1, 1, "Owner", "1234", 12345, 0, i, at(a[1]), at(a[1])))
        else:
            stores.append((1, 1, "Store", 0, i, at(a[1]), at(a[1])))
    complete, _ = enrich_transactions(spark.createDataFrame(pays, PAY), spark.createDataFrame(cards, CARD),
                                      spark.createDataFrame(stores, STORE))
    return sorted((r.transaction_id, r.card_owner, r.store_name) for r in complete.collect())


def test_enrichment_cases(spark):
    assert _enrich(spark, [("tx", 1, 0), ("card", 0), ("store", 0)]) == [(1, "Owner", "Store")]
    assert _enrich(spark, [("tx", 1, 0), ("card", 0), ("store", 5001)]) == []
    # the store window is centred on the later of payment and card
    assert _enrich(spark, [("tx", 1, 0), ("card", 4000), ("store", 9000)]) == [(1, "Owner", "Store")]
    # a card that arrives before any payment finds nothing
    assert _enrich(spark, [("card", 0), ("tx", 1, 1), ("store", 2)]) == []
    # two payments on one card: the next card and store records serve the later one only
    assert _enrich(spark, [("tx", 1, 0), ("tx", 2, 1), ("card", 2), ("store", 3)]) == [(2, "Owner", "Store")]


def test_only_small_sides_are_broadcast(spark):
    side = spark.range(100).selectExpr("id", "repeat('x', 1000) AS wide")
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()
    assert hinted(broadcast_if_small(side))
    assert not hinted(broadcast_if_small(side, max_rows=99)) and not hinted(broadcast_if_small(side, max_bytes=50_000))
