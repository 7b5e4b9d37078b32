"""Fixed vocabulary and table schemas of the funnel domain."""

from __future__ import annotations

from pyspark.sql import types as T

# Funnel stages in order; a stage's position is its ``order`` (0-3).
STAGES = ("visit", "signup", "activation", "purchase")

# Per-user flag column for each stage, in the same order.
FLAGS = ("visited", "signed_up", "activated", "purchased")

# Segment dimensions carried on every event.
DIMENSIONS = ("traffic_source", "device", "country")

# Stage transitions measured in hours: (label, column, from stage, to stage).
TRANSITIONS = (
    ("Visit → Signup", "time_visit_to_signup", "visit", "signup"),
    ("Signup → Activation", "time_signup_to_activation", "signup", "activation"),
    ("Activation → Purchase", "time_activation_to_purchase", "activation", "purchase"),
    ("Visit → Purchase", "time_visit_to_purchase", "visit", "purchase"),
)

# Model steps: (step, eligible flag, label flag).
STEPS = (
    (1, "visited", "signed_up"),
    (2, "signed_up", "activated"),
    (3, "activated", "purchased"),
)

# Separator of event names in a journey path (space, U+2192, space).
PATH_SEPARATOR = " → "

UNKNOWN = "unknown"

FUNNEL_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

UPLOAD_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_type", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField(
            "column_map",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("target", T.StringType()),
                        T.StructField("source", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

UPLOAD_LINES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

COMPANIES = T.StructType(
    [
        T.StructField("company_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

SCENARIOS = T.StructType(
    [
        T.StructField("scenario", T.StringType()),
        T.StructField("lift1", T.DoubleType()),
        T.StructField("lift2", T.DoubleType()),
        T.StructField("lift3", T.DoubleType()),
    ]
)

VIEW_FILTERS = T.StructType(
    [
        T.StructField("filter_id", T.LongType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("traffic_sources", T.ArrayType(T.StringType())),
        T.StructField("devices", T.ArrayType(T.StringType())),
        T.StructField("countries", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

AB_PAIRS = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("segment_column", T.StringType()),
        T.StructField("segment_a", T.StringType()),
        T.StructField("segment_b", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "funnel_events": FUNNEL_EVENTS,
    "upload_batches": UPLOAD_BATCHES,
    "upload_lines": UPLOAD_LINES,
    "companies": COMPANIES,
    "scenarios": SCENARIOS,
    "view_filters": VIEW_FILTERS,
    "ab_pairs": AB_PAIRS,
}

# Canonical stored event columns, in order.
STORED_COLUMNS = (
    "user_id",
    "event_name",
    "event_timestamp",
    "traffic_source",
    "device",
    "country",
    "revenue",
)
