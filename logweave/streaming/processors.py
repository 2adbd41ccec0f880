"""Stateful processors for the continuous jobs that need arrival order per key.

Each processor receives, per key and micro-batch, that key's new rows as
pandas frames; it sorts them in arrival order, applies them to the key's
state and emits results. Across micro-batches, batch order is arrival order.
State lives in the checkpointed state store (RocksDB), so it survives
restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

_EPOCH = pd.Timestamp(0, tz="UTC")
_US = pd.Timedelta(1, "us")


def to_micros(series: pd.Series) -> pd.Series:
    """Microseconds since the epoch of a timestamp column."""
    return ((pd.to_datetime(series, utc=True) - _EPOCH) // _US).astype("int64")


def from_micros(values) -> pd.Series:
    return pd.to_datetime(pd.Series(values, dtype="int64"), unit="us", utc=True)


def _py(x):
    """A plain Python value for the state store (numpy scalars unwrapped, missing as None)."""
    if x is None:
        return None
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return x.item() if hasattr(x, "item") else x


def _frame(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    chunks = [c for c in rows if len(c)]
    return pd.concat(chunks, ignore_index=True) if chunks else pd.DataFrame()


class TickBuffer(StatefulProcessor):
    """Per log partition: hold the latest row per key, flush it at each tick of stream time.

    A row fires when it is the partition's first or moves stream time into a
    new interval; the firing row joins the buffer before the flush. Offsets read
    are kept as ranges, so re-deliveries are skipped. A row read after later ones of its
    partition is no re-delivery: it joins the present buffer, unless that holds a later row of
    its key, and is released at the next tick. What was released before is never taken back.
    """

    CHUNK = 10_000  # offsets whose ranges are one entry of the state

    def __init__(self, interval_seconds: float, key: str, value_columns: list[str], value_schema: str, key_schema: str):
        self.interval = int(interval_seconds * 1_000_000)
        self.key = key
        self.value_columns = value_columns
        self.value_schema = value_schema
        self.key_schema = key_schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("clock", "st LONG, last_offset LONG")
        self.buffer = handle.getMapState("buffer", self.key_schema, "log_offset LONG, " + self.value_schema)
        self.seen = handle.getMapState("seen", "chunk LONG", "bounds ARRAY<LONG>")

    def _first_deliveries(self, offsets: np.ndarray) -> np.ndarray:
        """Which of the sorted offsets were not read before; notes all of them as read."""
        new = np.ones(len(offsets), bool)
        for chunk in np.unique(offsets // self.CHUNK).tolist():
            at = offsets // self.CHUNK == chunk
            bounds = np.array(self.seen.getValue((chunk,))[0] if self.seen.containsKey((chunk,)) else [], np.int64)
            # ranges are pairs of a first offset and the one after the last: inside, an odd number of bounds lies below
            new[at] = np.searchsorted(bounds, offsets[at], "right") % 2 == 0
            held = np.zeros(self.CHUNK + 2, bool)
            for low, high in bounds.reshape(-1, 2) - chunk * self.CHUNK:
                held[low + 1:high + 1] = True
            held[offsets[at] - chunk * self.CHUNK + 1] = True
            merged = np.flatnonzero(held[1:] != held[:-1]) + chunk * self.CHUNK
            self.seen.updateValue((chunk,), (merged.tolist(),))
        return new

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _frame(rows)
        if df.empty:
            return
        st, last_offset = self.clock.get() if self.clock.exists() else (None, None)
        df = df.drop_duplicates("log_offset").sort_values("log_offset")
        df = df[self._first_deliveries(df["log_offset"].to_numpy(np.int64))]
        if df.empty:
            return
        times = to_micros(df["event_ts"]).tolist()
        buffer = {k: v for k, v in self.buffer.iterator()}
        out = []
        for t, row in zip(times, df.itertuples(index=False)):
            rec = row._asdict()
            held = buffer.get((rec[self.key],))
            if held is None or held[0] < rec["log_offset"]:
                buffer[(rec[self.key],)] = (rec["log_offset"], *[rec[c] for c in self.value_columns])
            if last_offset is not None and rec["log_offset"] < last_offset:
                continue  # read late: the clock has passed it
            prev = st
            st = t if prev is None else max(prev, t)
            fires = prev is None or st // self.interval > prev // self.interval
            if fires:
                for (k,), v in buffer.items():
                    out.append((key[0], st, k, *v))
                buffer = {}
        last_offset = max(int(df["log_offset"].iloc[-1]), -1 if last_offset is None else last_offset)
        self.clock.update((int(st), last_offset))
        self.buffer.clear()
        for k, v in buffer.items():
            self.buffer.updateValue(tuple(_py(x) for x in k), tuple(_py(x) for x in v))
        if out:
            cols = ["partition_id", "_emit_us", self.key, "src_log_offset", *self.value_columns]
            res = pd.DataFrame(out, columns=cols)
            res["emit_ts"] = from_micros(res.pop("_emit_us"))
            yield res

    def close(self) -> None:
        pass
