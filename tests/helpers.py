"""Building small tables folders for the tests."""

import datetime as dt
import tempfile

from keyledger.schemas import TABLES


def write_tables(spark, feed_rows, current_rows=(), revision_rows=(), batch_rows=(), removal_rows=()):
    """A tables folder holding the given rows (other tables empty)."""
    root = tempfile.mkdtemp(prefix="keyledger-tables-")
    content = {"route_feed": feed_rows, "route_current": current_rows, "revision_info": revision_rows,
               "route_audit": (), "route_batches": batch_rows, "route_removals": removal_rows,
               "route_snapshots": (), "snapshot_history": ()}
    for name, rows in content.items():
        spark.createDataFrame(list(rows), TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def feed(payloads, day=dt.datetime(2024, 6, 1, 8, 0), keys=None):
    """Feed rows with consecutive seq, one per payload, one minute apart."""
    return [(i + 1, 0, i, day + dt.timedelta(minutes=i), (keys or {}).get(i, "K1"), p)
            for i, p in enumerate(payloads)]
