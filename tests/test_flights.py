"""Passenger lists attached to flights, and closed passenger windows joined to flights."""

from __future__ import annotations

import datetime as dt
import random

from fixtures import T0, at
from logweave.plans import flights
from logweave.plans.flights import attach_passengers, attach_windows, closed_passenger_windows

PASS = ("passenger_key string, passenger_id string, name string, sit_code string, flight_id string, "
        "flight_date timestamp, partition_id int, log_offset long, event_ts timestamp, ingest_ts timestamp")
FLIGHT = ("flight_id string, flight_date timestamp, origin string, destination string, "
          "passenger_list array<struct<passenger_id:string,name:string,sit_code:string,flight_id:string,flight_date:timestamp>>, "
          "partition_id int, log_offset long, event_ts timestamp, ingest_ts timestamp")


def _inputs(spark, arrivals):
    """``arrivals``: ("p", passenger id, ms) or ("f", ms), in arrival order, all for flight 1 at T0.

    Record times are as given; append times rise by 1 ms per arrival.
    """
    ps, fs = [], []
    for i, a in enumerate(arrivals):
        if a[0] == "p":
            ps.append((a[1], a[1], f"PersonName {a[1]}", "BCN", "1", T0, 0, i, at(a[2]), at(i)))
        else:
            fs.append(("1", T0, "Barcelona", "Berlin", [], 0, i, at(a[1]), at(i)))
    return spark.createDataFrame(ps, PASS), spark.createDataFrame(fs, FLIGHT)


def _lists(spark, arrivals):
    p, f = _inputs(spark, arrivals)
    return sorted((r.log_offset, [x.passenger_id for x in r.passenger_list]) for r in attach_passengers(p, f).collect())


def test_flight_gets_passengers_that_arrived_before_it(spark):
    arrivals = [("p", str(i), i) for i in range(5)] + [("f", 10)]
    assert _lists(spark, arrivals) == [(5, ["0", "1", "2", "3", "4"])]


def test_flight_before_its_passengers_gets_nothing_and_repeats_stay(spark):
    assert _lists(spark, [("f", 0), ("p", "0", 1), ("p", "1", 2)]) == []
    assert _lists(spark, [("p", "0", 0), ("p", "0", 1), ("f", 2), ("p", "1", 3)]) == [(2, ["0", "0"])]


def _windows(spark, arrivals):
    p, f = _inputs(spark, arrivals)
    out = attach_windows(closed_passenger_windows(p), f)
    return sorted((r.window_start, r.last_ts, list(r.passenger_ids)) for r in out.collect())


def test_closed_window_joins_flight_within_an_hour(spark):
    arrivals = [("f", 0)] + [("p", str(i), 1000 * i) for i in range(5)] + [("p", "6", 3660000)]
    assert _windows(spark, arrivals) == [(T0, at(4000), ["0", "1", "2", "3", "4"])]


def test_late_passenger_is_dropped_and_two_windows_give_two_rows(spark):
    arrivals = [("f", 0), ("p", "0", 0), ("p", "1", 600000), ("p", "late", 5)]
    assert _windows(spark, arrivals) == [(T0, at(0), ["0"]), (at(600000), at(600000), ["1"])]


def test_long_passenger_lists_grow_by_one_record_each(spark, tmp_path):
    start = dt.datetime(2026, 3, 2)
    order = random.Random(4).sample(range(350), 350)
    rows = [(k % 3, k, start + dt.timedelta(seconds=at), "F1" if k % 7 else "F2", start, f"p{k % 40}" if k % 50 else None) for k, at in enumerate(order)]
    schema = "partition_id int, log_offset long, ingest_ts timestamp, flight_id string, flight_date timestamp, passenger_id string"
    spark.createDataFrame(rows + rows[:20], schema).write.parquet(str(tmp_path / "passengers.parquet"))
    found = flights.collect_changelog(spark, str(tmp_path))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    got = {r.log_offset: (r.flight_id, r.list_so_far, r.list_len) for r in found.collect()}
    lists, expected = {"F1": [], "F2": []}, {}
    for _, k, _, flight, _, passenger in sorted(rows, key=lambda r: r[2]):
        lists[flight].append(passenger)
        expected[k] = (flight, [*lists[flight]], len(lists[flight]))
    assert found.count() == len(rows) and got == expected
