"""Flight jobs: passenger lists per flight, attached to flight records.

``passengers`` are check-in records of a flight (flight_id, flight_date);
``flights`` are flight records published before departure and sometimes
re-published; ``airport_dictionary`` is a changelog of code names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.time import floor_ms_between
from logweave.operators.broadcast import broadcast_if_small
from logweave.operators.intervals import band_join
from logweave.operators.windows import collect_windows, global_clock_late, partition_clock_late, with_window
from logweave.session import configure, run_dir
from logweave.sources.global_table import table_final_state
from logweave.sources.sinks import read_topics, write_fixed_topic
from logweave.sources.topics import distinct_positions, load_table

POS = ["partition_id", "log_offset"]
FLIGHT_KEY = ["flight_id", "flight_date"]
ARRIVAL = ["ingest_ts", "partition_id", "log_offset"]
WINDOW_SECONDS = 600
JOIN_RANGE_US = 3600 * 1_000_000
LIST_PIECE = 100  # records of one flight whose growing lists are made together


def passengers(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return distinct_positions(load_table(spark, root, "passengers"), POS)


def flights(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return distinct_positions(load_table(spark, root, "flights"), POS)


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("flight_id").isNotNull() & F.col("flight_date").isNotNull())


# ------------------------------------------------------------- lists


def collect_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Passenger ids per flight in arrival order, repeats kept."""
    p = _keyed(passengers(spark, root))
    grouped = p.groupBy(*FLIGHT_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*ARRIVAL, "passenger_id"))).alias("_l")
    )
    return grouped.select(
        *FLIGHT_KEY,
        F.transform("_l", lambda x: x["passenger_id"]).alias("passenger_ids"),
        F.size("_l").cast("bigint").alias("n_records"),
    )


def collect_changelog(spark: SparkSession, root: str) -> DataFrame:
    """After each passenger record, the growing passenger list of its flight.

    Each flight's list is sorted once, and every record takes the part up to its own
    place. Long lists are dealt out in pieces, so that a busy flight is not one task.
    """
    lists = _keyed(passengers(spark, root)).groupBy(*FLIGHT_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*ARRIVAL, "passenger_id"))).alias("_l")
    )
    pieces = lists.select("*", F.explode(F.sequence(F.lit(0), F.size("_l") - 1, F.lit(LIST_PIECE))).alias("_first")).select(
        *FLIGHT_KEY, "_first",
        F.transform(F.slice("_l", F.col("_first") + 1, LIST_PIECE), lambda x: F.struct(*[x[c].alias(c) for c in POS])).alias("_at"),
        F.transform(F.slice("_l", 1, F.col("_first") + LIST_PIECE), lambda x: x["passenger_id"]).alias("_ids"),
    )
    rows = pieces.repartition(*FLIGHT_KEY, "_first").select(*FLIGHT_KEY, "_first", "_ids", F.posexplode("_at").alias("_n", "_r"))
    length = F.col("_first") + F.col("_n") + 1
    return rows.select("_r.*", *FLIGHT_KEY, F.slice("_ids", 1, length).alias("list_so_far"), length.cast("bigint").alias("list_len"))


PASSENGER_FIELDS = ["passenger_id", "name", "sit_code", "flight_id", "flight_date"]


def attach_passengers(pass_df: DataFrame, flight_df: DataFrame, arrived: Sequence[str] = ("ingest_ts",)) -> DataFrame:
    """Each flight record with the passengers of its flight that arrived before it.

    Arrival order is (ingest_ts, passengers first, partition_id, log_offset), so
    a passenger precedes a flight exactly when its ingest_ts is not later. ``arrived``
    may name more columns that tell when a record arrived, most significant first. The
    flight's own list is replaced; flights without earlier passengers are
    dropped.
    """
    lists = _keyed(pass_df).groupBy(*FLIGHT_KEY).agg(
        F.sort_array(
            F.collect_list(F.struct(F.struct(*arrived).alias("at"), *POS, F.struct(*PASSENGER_FIELDS).alias("p")))
        ).alias("_l")
    )
    f = flight_df.select(*POS, *FLIGHT_KEY, "origin", "destination", F.struct(*arrived).alias("_f_at"))
    joined = f.join(lists, FLIGHT_KEY, "inner")
    before = F.filter("_l", lambda x: x["at"] <= F.col("_f_at"))
    out = joined.select(
        *POS, *FLIGHT_KEY, "origin", "destination", F.transform(before, lambda x: x["p"]).alias("passenger_list")
    ).withColumn("n_passengers", F.size("passenger_list").cast("bigint"))
    return out.where(F.col("n_passengers") > 0)


MANIFEST_COLUMNS = [*POS, *FLIGHT_KEY, "origin", "destination", "passenger_list", "n_passengers"]


def run_flight_manifest(pass_df: DataFrame, flight_df: DataFrame, out_path: str, topic: str = "enriched.flights") -> None:
    """Entry point: write enriched flights to the output topic, ordered by flight key."""
    write_fixed_topic(attach_passengers(pass_df, flight_df), out_path, topic, FLIGHT_KEY)


def flight_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Flight records with the passengers that arrived before them, as written to the output topic."""
    out = run_dir(spark, "flight_manifest")
    p, f = passengers(spark, root), flights(spark, root)
    run_flight_manifest(p, f, out)
    schema = T.StructType(attach_passengers(p, f).schema.fields + [T.StructField("topic", T.StringType())])
    return read_topics(spark, out, schema).select(*MANIFEST_COLUMNS)


# ------------------------------------------------------ boarding lists

BOARDED = ["passenger_id", "name", "sit_code"]


def latest_records(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The last record of each key in arrival order, with its arrival position."""
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*columns, *ARRIVAL), F.struct(*ARRIVAL)).alias("_w"))
    return last.select(*keys, "_w.*")


def boarding_lists(passenger_now: DataFrame, flight_now: DataFrame) -> DataFrame:
    """One row per flight with the passengers whose last record puts them there, by passenger id.

    Both inputs hold each key once. A passenger who moved is found under the new flight
    only, so no list needs to be searched for members that left it.
    """
    lists = _keyed(passenger_now).groupBy(*FLIGHT_KEY).agg(F.sort_array(F.collect_list(F.struct(*BOARDED))).alias("passengers"))
    nobody = F.array().cast(lists.schema["passengers"].dataType)
    return flight_now.join(lists, FLIGHT_KEY, "left").select(*FLIGHT_KEY, "origin", "destination", F.coalesce("passengers", nobody).alias("passengers"))


def boarding_list_job(spark: SparkSession, root: str) -> DataFrame:
    """The current boarding list of every flight; passengers who moved to another flight are on that one's list only."""
    configure(spark)
    now = latest_records(load_table(spark, root, "passengers"), ["passenger_id"], ["name", "sit_code", *FLIGHT_KEY])
    return boarding_lists(now, latest_records(_keyed(load_table(spark, root, "flights")), FLIGHT_KEY, ["origin", "destination"]))


# ----------------------------------------------------------- windows


def window_collect(spark: SparkSession, root: str) -> DataFrame:
    """Passenger ids per flight and 10-minute window of record time."""
    p = with_window(_keyed(passengers(spark, root)), "event_ts", WINDOW_SECONDS)
    w = collect_windows(p, FLIGHT_KEY, "event_ts", "passenger_id", ARRIVAL)
    return w.select(*FLIGHT_KEY, "window_start", "window_end", F.col("values").alias("passenger_ids"), "last_ts")


def unwindow_results(spark: SparkSession, root: str) -> DataFrame:
    """Windowed passenger lists keyed by flight and their last member time, window bounds dropped."""
    return window_collect(spark, root).select(*FLIGHT_KEY, "last_ts", "passenger_ids")


def drop_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Passenger records marked late against their partition's stream time (10-minute windows, no grace)."""
    marked = partition_clock_late(passengers(spark, root), "event_ts", WINDOW_SECONDS)
    return marked.select(*POS, "window_start", "is_late")


def on_time_windows(spark: SparkSession, root: str) -> DataFrame:
    """Passenger ids per flight and 10-minute window, without records that came after their window had closed."""
    marked = partition_clock_late(_keyed(passengers(spark, root)), "event_ts", WINDOW_SECONDS)
    w = collect_windows(marked.where(~F.col("is_late")), FLIGHT_KEY, "event_ts", "passenger_id", ARRIVAL)
    return w.select(*FLIGHT_KEY, "window_start", F.col("values").alias("passenger_ids"), "n_records")


def emit_final_windows(spark: SparkSession, root: str) -> DataFrame:
    """Passenger windows that closed by the end of input, each once."""
    p = passengers(spark, root)
    final_time = p.select(F.max("event_ts")).scalar()
    w = collect_windows(with_window(_keyed(p), "event_ts", WINDOW_SECONDS), FLIGHT_KEY, "event_ts", "passenger_id", ARRIVAL)
    return w.where(F.col("window_end") <= final_time).select(*FLIGHT_KEY, "window_start", "n_records", "last_ts")


def closed_passenger_windows(pass_df: DataFrame, size_seconds: int = WINDOW_SECONDS, grace_seconds: int = 0) -> DataFrame:
    """Per flight and window, the passenger ids of records that were not late, and the last member time.

    Lateness uses one clock over all passengers in arrival order. At the end of
    input every window closes.
    """
    marked = global_clock_late(_keyed(pass_df), "event_ts", size_seconds, grace_seconds)
    kept = marked.where(~F.col("is_late"))
    return collect_windows(kept, FLIGHT_KEY, "event_ts", "passenger_id", ARRIVAL)


def attach_windows(windows: DataFrame, flight_df: DataFrame, range_us: int = JOIN_RANGE_US) -> DataFrame:
    """Each flight record paired with every closed window of its flight whose last time is within range."""
    w = windows.select(
        F.col("flight_id").alias("w_flight_id"), F.col("flight_date").alias("w_flight_date"),
        "window_start", "last_ts", F.col("values").alias("passenger_ids"),
    )
    f = flight_df.select(*POS, *FLIGHT_KEY, F.col("event_ts").alias("f_ts"))
    j = band_join(f, w, FLIGHT_KEY, ["w_flight_id", "w_flight_date"], "f_ts", "last_ts", range_us, range_us, "inner")
    return j.select(*POS, *FLIGHT_KEY, "window_start", "last_ts", "passenger_ids")


def run_flight_window_manifest(pass_df: DataFrame, flight_df: DataFrame, out_path: str, topic: str = "enriched.flights.windowed",
                               size_seconds: int = WINDOW_SECONDS, grace_seconds: int = 0, range_us: int = JOIN_RANGE_US) -> None:
    """Entry point: drop late passengers, close windows, attach them to flights, write to the output topic."""
    rows = attach_windows(closed_passenger_windows(pass_df, size_seconds, grace_seconds), flight_df, range_us)
    write_fixed_topic(rows, out_path, topic, FLIGHT_KEY)


def flight_window_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Flight records with each closed passenger window within an hour, as written to the output topic."""
    out = run_dir(spark, "flight_window_manifest")
    p, f = passengers(spark, root), flights(spark, root)
    run_flight_window_manifest(p, f, out)
    schema = T.StructType(attach_windows(closed_passenger_windows(p), f).schema.fields + [T.StructField("topic", T.StringType())])
    return read_topics(spark, out, schema).select(*POS, *FLIGHT_KEY, "window_start", "last_ts", "passenger_ids")


# ------------------------------------------------------------- joins


def window_inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Passenger and flight records of one flight whose record times are within an hour."""
    p = _keyed(passengers(spark, root)).select(
        F.col("partition_id").alias("p_partition_id"), F.col("log_offset").alias("p_log_offset"),
        "flight_id", "flight_date", "passenger_id", F.col("event_ts").alias("p_ts"),
    )
    f = _keyed(flights(spark, root)).select(
        F.col("partition_id").alias("f_partition_id"), F.col("log_offset").alias("f_log_offset"),
        F.col("flight_id").alias("f_flight_id"), F.col("flight_date").alias("f_flight_date"), F.col("event_ts").alias("f_ts"),
    )
    j = band_join(p, f, FLIGHT_KEY, ["f_flight_id", "f_flight_date"], "p_ts", "f_ts", JOIN_RANGE_US, JOIN_RANGE_US, "inner")
    return j.select("p_partition_id", "p_log_offset", "f_partition_id", "f_log_offset", "flight_id", "passenger_id")


def translate_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    """Flight origin and destination translated through the code dictionary; unknown codes kept."""
    configure(spark)
    dictionary = table_final_state(load_table(spark, root, "airport_dictionary"), ["dict_key"], "dict_value")
    d = broadcast_if_small(dictionary.select("dict_key", "dict_value"))
    f = flights(spark, root)
    o = d.select(F.col("dict_key").alias("_ok"), F.col("dict_value").alias("_ov"))
    t = d.select(F.col("dict_key").alias("_dk"), F.col("dict_value").alias("_dv"))
    j = f.join(o, f["origin"] == o["_ok"], "left").join(t, f["destination"] == t["_dk"], "left")
    return j.select(
        *POS, *FLIGHT_KEY,
        F.when(F.col("_ok").isNotNull(), F.col("_ov")).otherwise(F.col("origin")).alias("origin_name"),
        F.when(F.col("_dk").isNotNull(), F.col("_dv")).otherwise(F.col("destination")).alias("destination_name"),
    )


# ------------------------------------------------------------- time


def assign_event_time(spark: SparkSession, root: str, mode: str = "record") -> DataFrame:
    """Each passenger record's event time (record time, or append time with mode='append') and its lag."""
    if mode not in ("record", "append"):
        raise ValueError("mode must be 'record' or 'append'")
    p = passengers(spark, root)
    chosen = F.col("event_ts") if mode == "record" else F.col("ingest_ts")
    return p.select(*POS, chosen.alias("event_time"), floor_ms_between(F.col("ingest_ts"), F.col("event_ts")).alias("lag_ms"))


# ---------------------------------------------------------- sampling

SAMPLE_SEED = 20260302


def sampled_positions(df: DataFrame, fraction: float, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each log position independently with probability ``fraction``.

    The draw is a hash of the position, so repeated deliveries of a record
    agree and reruns pick the same sample on any cluster layout.
    """
    draw = F.pmod(F.xxhash64(F.col("partition_id"), F.col("log_offset"), F.lit(seed)), F.lit(1_000_000))
    return df.where(draw < F.lit(int(round(fraction * 1_000_000))))


def approx_flight_sizes(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """Passengers per flight estimated from a 10% sample of check-in records."""
    configure(spark)
    raw = load_table(spark, root, "passengers")
    sample = distinct_positions(sampled_positions(_keyed(raw), fraction), POS)
    return sample.groupBy(*FLIGHT_KEY).agg(F.count(F.lit(1)).alias("n_sampled")).select(
        *FLIGHT_KEY, F.round(F.col("n_sampled") / F.lit(fraction)).cast("bigint").alias("est_records"), "n_sampled"
    )
