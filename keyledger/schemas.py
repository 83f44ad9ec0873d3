"""Fixed schemas of the route pipeline.

Every table is read with one of these declared schemas, never an inferred one,
so a drifting file fails loudly instead of changing column types downstream.
"""

from pyspark.sql import types as T

FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Wire field names of a route payload, in the order the encoder writes them.
WIRE_FIELDS = ["airline", "sourceAirport", "destinationAirport", "codeShare",
               "stops", "equipment", "departureTime"]

# Snake-case table columns of a route, matching WIRE_FIELDS one to one.
ROUTE_FIELDS = ["airline", "source_airport", "destination_airport", "code_share",
                "stops", "equipment", "departure_time"]

IDENTITY_FIELDS = ["airline", "source_airport", "destination_airport", "departure_time"]
MUTABLE_FIELDS = ["code_share", "stops", "equipment"]

ROUTE = T.StructType([
    T.StructField("airline", T.StringType()),
    T.StructField("source_airport", T.StringType()),
    T.StructField("destination_airport", T.StringType()),
    T.StructField("code_share", T.StringType()),
    T.StructField("stops", T.IntegerType()),
    T.StructField("equipment", T.StringType()),
    T.StructField("departure_time", T.TimestampNTZType()),
])

STAMPS = T.StructType([
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("updated_by", T.StringType()),
    T.StructField("version", T.LongType()),
])

TABLE = T.StructType([T.StructField("id", T.StringType())] + ROUTE.fields + STAMPS.fields)
TABLE_COLUMNS = [f.name for f in TABLE.fields]

HISTORY = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("rev", T.LongType()),
     T.StructField("revtype", T.ShortType())] + ROUTE.fields + STAMPS.fields)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

REVISIONS = T.StructType([
    T.StructField("rev", T.LongType()),
    T.StructField("revtstmp", T.LongType()),
    T.StructField("username", T.StringType()),
])

BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("submitted_by", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("source_airport", T.StringType()),
    T.StructField("destination_airport", T.StringType()),
    T.StructField("code_share", T.StringType()),
    T.StructField("stops", T.IntegerType()),
    T.StructField("equipment", T.StringType()),
    T.StructField("departure_time", T.TimestampNTZType()),
])

REMOVALS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# What a streaming service leaves per micro-batch.
_BATCH = [T.StructField("batch_id", T.LongType())]
SNAPSHOTS = T.StructType(_BATCH + TABLE.fields)
SNAPSHOT_HISTORY = T.StructType(_BATCH + HISTORY.fields)

# Table names as stored under a tables folder, with their declared schemas.
TABLES = {
    "route_feed": FEED,
    "route_current": TABLE,
    "route_audit": HISTORY,
    "revision_info": REVISIONS,
    "route_batches": BATCHES,
    "route_removals": REMOVALS,
    "route_snapshots": SNAPSHOTS,
    "snapshot_history": SNAPSHOT_HISTORY,
}

# Change types of the history table.
REVTYPE_INSERT, REVTYPE_UPDATE, REVTYPE_DELETE = 0, 1, 2

# Column limits of the relational route table and revision log.
TEXT_LIMIT = 255
USER_LIMIT = 64
ID_LENGTH = 32
