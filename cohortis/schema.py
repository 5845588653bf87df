"""Fixed schemas of the tracking record and of the published results.

The tracking log is never schema-inferred: every reader applies one of these
schemas, so files written by older record versions (or carrying extra fields)
read into the same columns, missing fields as null.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Tracking fields, in record order; all are nullable text as delivered.
TRACKING_FIELDS = [
    "app_id",
    "ios_ifa",
    "android_id",
    "open_udid",
    "network_id",
    "site_id",
    "event_name",
    "event_type",
    "event_annotation",
    "timestamp",
]

# Device id columns in order of precedence.
DEVICE_ID_COLUMNS = ["ios_ifa", "android_id", "open_udid"]

# Current record version, as stored in the day folders.
EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TRACKING_FIELDS]
    + [
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("folder", T.StringType(), True),
        T.StructField("d", T.StringType(), True),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Older record version: no site_id, received_at or folder.
LEGACY_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TRACKING_FIELDS if name != "site_id"]
    + [T.StructField("d", T.StringType(), True)]
)

# Install retention result, one row per (app_id, device_id).
RETENTION_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType(), True),
        T.StructField("device_id", T.StringType(), True),
        T.StructField("network_id", T.StringType(), True),
        T.StructField("site_id", T.StringType(), True),
        T.StructField("day1", T.IntegerType(), True),
        T.StructField("day2", T.IntegerType(), True),
        T.StructField("day3_plus", T.IntegerType(), True),
    ]
)

RETENTION_COLUMNS = [f.name for f in RETENTION_SCHEMA.fields]

# Warehouse fact table: the retention result plus the id column that gave device_id.
FACT_SCHEMA = T.StructType(
    RETENTION_SCHEMA.fields + [T.StructField("user_id_type", T.StringType(), True)]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
