"""Per-id upsert state for the streaming service.

Each route id keeps its current table row and the highest offset applied from
each topic partition in Spark's state store, seeded once from the stored table.  Every micro-batch
classifies the id's new records against that state (insert, update or none),
exactly as the batch load does, and emits one row per record.  Records at or
below the offset stored for their partition are replays and are skipped, so a
restart never applies a record twice and a lagging partition loses none.  The module is pickled by value, so executors need no installed
copy of the package.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

MUTABLE = ["code_share", "stops", "equipment"]
IDENTITY = ["airline", "source_airport", "destination_airport", "departure_time"]
ROW_FIELDS = ["airline", "source_airport", "destination_airport", "code_share", "stops", "equipment",
              "departure_time", "created_at", "updated_at", "created_by", "updated_by", "version"]

STATE_SCHEMA = T.StructType([
    T.StructField("airline", T.StringType()), T.StructField("source_airport", T.StringType()),
    T.StructField("destination_airport", T.StringType()), T.StructField("code_share", T.StringType()),
    T.StructField("stops", T.IntegerType()), T.StructField("equipment", T.StringType()),
    T.StructField("departure_time", T.TimestampNTZType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()), T.StructField("created_by", T.StringType()),
    T.StructField("updated_by", T.StringType()), T.StructField("version", T.LongType()),
    T.StructField("offsets", T.StringType()),
])

# One row per applied record: its change kind, the row version after it and,
# for effective changes, the full after-image; plus what the topic needs.
SENT_FIELDS = ["airline", "source_airport", "destination_airport", "code_share", "stops", "equipment",
               "departure_time"]
EVENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("ingest_ts", T.TimestampNTZType()), T.StructField("change", T.StringType()),
] + [T.StructField(f"sent_{f.name}", f.dataType) for f in STATE_SCHEMA.fields if f.name in SENT_FIELDS]
  + [f for f in STATE_SCHEMA.fields if f.name != "offsets"])


def _py(v):
    """A pandas/numpy scalar as the plain Python value the state store takes."""
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, np.integer):
        return int(v)
    return v


def new_records(rows: pd.DataFrame, offsets: str) -> tuple[pd.DataFrame, str]:
    """An id's records beyond ``offsets``, once each in seq order, and the
    offsets after them.  Offsets are JSON, as the state store takes no maps:
    the highest one applied from each topic partition."""
    known = json.loads(offsets)
    seen = rows["topic_partition"].astype(str).map(known).fillna(-1)
    rows = rows[rows["source_offset"] > seen].drop_duplicates("seq").sort_values("seq")
    high = rows.groupby("topic_partition")["source_offset"].max()
    return rows, json.dumps(known | {str(p): int(o) for p, o in high.items()})


class RouteUpsert(StatefulProcessor):
    """Classifies an id's records in seq order against its current row."""

    def __init__(self, user: str = "system"):
        self.user = user

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.row = handle.getValueState("row", STATE_SCHEMA)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        first = initialState.iloc[0]
        self.row.update(tuple(_py(first[f]) for f in ROW_FIELDS) + ("{}",))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        state = dict(zip(STATE_SCHEMA.names, self.row.get())) if self.row.exists() else None
        pdf, offsets = new_records(pd.concat(list(rows), ignore_index=True), state["offsets"] if state else "{}")
        if pdf.empty:
            return
        pdf = pdf.reset_index(drop=True)
        # Each record is compared with the one before it (the state's row for
        # the first): after any change the row holds that change's values.
        values = pdf[MUTABLE].astype(object).where(pdf[MUTABLE].notna(), None)
        before = values.shift(1)
        if state is not None:
            before.iloc[0] = [state[m] for m in MUTABLE]
        same = pd.Series(True, index=pdf.index)
        for m in MUTABLE:
            same &= (values[m] == before[m]) | (values[m].isna() & before[m].isna())
        change = np.where(same, "none", "update").astype(object)
        if state is None:
            change[0] = "insert"
            first = pdf.iloc[0]
            fixed = {f: _py(first[f]) for f in IDENTITY}
            fixed.update(created_at=_py(first["ingest_ts"]), created_by=self.user)
            base = 0
        else:
            fixed = {f: state[f] for f in IDENTITY + ["created_at", "created_by"]}
            base = state["version"]
        effective = change != "none"
        version = base + np.cumsum(change == "update")
        out = pd.DataFrame({
            "seq": pdf["seq"], "id": key[0], "ingest_ts": pdf["ingest_ts"], "change": change,
            **{f"sent_{f}": pdf[f"sent_{f}"] for f in SENT_FIELDS},
        })
        for f in ROW_FIELDS[:-1]:
            if f in MUTABLE:
                col = values[f]
            elif f == "updated_at":
                col = pdf["ingest_ts"].astype(object)
            elif f == "updated_by":
                col = pd.Series(self.user, index=pdf.index, dtype=object)
            else:
                col = pd.Series([fixed[f]] * len(pdf), index=pdf.index, dtype=object)
            out[f] = col.where(effective, None)
        out["version"] = version
        if effective.any():
            last = out[effective].iloc[-1]
            state = {f: _py(last[f]) for f in ROW_FIELDS}
        state["offsets"] = offsets
        self.row.update(tuple(state[f] for f in STATE_SCHEMA.names))
        yield out[EVENT_SCHEMA.names]

    def close(self) -> None:
        pass


cloudpickle.register_pickle_by_value(sys.modules[__name__])
