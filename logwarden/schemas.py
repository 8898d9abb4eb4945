"""Declared schemas of the input tables and of the tables the jobs produce."""

from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

LOG_SOURCES_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("log_type", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

ALERT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("alert_id", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("rule_severity", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("context", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

# One typed event per parsed log line; a format leaves the columns it lacks null.
EVENT_FIELDS = [
    ("source", T.StringType()),
    ("file_path", T.StringType()),
    ("line_no", T.LongType()),
    ("log_type", T.StringType()),
    ("timestamp", T.TimestampNTZType()),
    ("source_ip", T.StringType()),
    ("user", T.StringType()),
    ("action", T.StringType()),
    ("method", T.StringType()),
    ("path", T.StringType()),
    ("status", T.IntegerType()),
    ("bytes_sent", T.LongType()),
    ("hostname", T.StringType()),
    ("port", T.IntegerType()),
    ("auth_type", T.StringType()),
    ("event_id", T.IntegerType()),
    ("description", T.StringType()),
    ("account", T.StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])

ALERT_COLUMNS = [
    "source",
    "alert_type",
    "severity",
    "rule_severity",
    "timestamp",
    "source_ip",
    "details",
    "context",
    "count_source_ip",
]

# The three line tables and the log format each one carries.
LINE_TABLES = {
    "access_lines": "apache",
    "auth_lines": "ssh",
    "winevent_lines": "windows",
}
