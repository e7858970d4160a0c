"""Column names and declared schemas of the backlog tables."""

from pyspark.sql import types as T

# Snapshot schema used by every operator.
DATE = "snapshot_date"
TICKET = "ticket_ref"
EXCEPTION = "exception"

# Arrival order of a row: later delivery first, then file name, then sheet line.
# Rows equal in all three are whole copies of one another.
ARRIVAL = ("loaded_at", "extract_file", "sheet_row")

# Headers the workbooks carry for the three required columns, in the order in
# which a missing one is reported.
REQUIRED_HEADERS = ("Date", "Référence du ticket", "Exception")

SNAPSHOT_ROWS = T.StructType([
    T.StructField("extract_file", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("date_cell", T.StringType()),
    T.StructField("ticket_ref", T.StringType()),
    T.StructField("exception", T.StringType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("summary", T.StringType()),
    T.StructField("assignee_group", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("comment", T.StringType()),
])

EXTRACT_FILES = T.StructType([
    T.StructField("extract_file", T.StringType()),
    T.StructField("queue", T.StringType()),
    T.StructField("file_day", T.DateType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("sheet_names", T.ArrayType(T.StringType())),
    T.StructField("headers", T.ArrayType(T.StringType())),
])

ANALYSIS_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("previous_day", T.DateType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("dedup", T.BooleanType()),
    T.StructField("selected", T.ArrayType(T.StringType())),
    T.StructField("top_n", T.IntegerType()),
])

CALENDAR_OVERRIDES = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("previous_day", T.DateType()),
    T.StructField("reason", T.StringType()),
])

TABLES = {
    "snapshot_rows": SNAPSHOT_ROWS,
    "extract_files": EXTRACT_FILES,
    "analysis_requests": ANALYSIS_REQUESTS,
    "calendar_overrides": CALENDAR_OVERRIDES,
}

# Flow result: counts of tickets that left, arrived, and were open on a date.
FLOW = T.StructType([
    T.StructField(DATE, T.DateType()),
    T.StructField("treated_count", T.LongType()),
    T.StructField("new_count", T.LongType()),
    T.StructField("ticket_count", T.LongType()),
])
