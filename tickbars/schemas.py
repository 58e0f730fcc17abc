"""Column types and table schemas shared by every operator."""

from pyspark.sql import types as T

# Exact price type of stored ticks and bars: 18 digits, 8 after the point.
PRICE = T.DecimalType(18, 8)
# Elapsed seconds with microsecond resolution, as gap reports show them.
SECONDS = T.DecimalType(18, 6)

# Name of the partition column of every stored table: the UTC date of its time.
DATE_COL = "utc_date"

# Quote identity: two quotes with these values equal are the same quote.
IDENTITY = ["symbol", "ts", "bid", "ask"]
# Key of a bar at any width.
BAR_KEY = ["symbol", "bucket_ts"]

QUOTES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("bid", PRICE),
    T.StructField("ask", PRICE),
    T.StructField("mid", PRICE),
    T.StructField("spread", PRICE),
    T.StructField("received_at", T.TimestampType()),
])
TICK_COLUMNS = ["tick_id", "seq", "run_id", "symbol", "ts", "bid", "ask", "mid", "spread"]

BARS_1M = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bucket_ts", T.TimestampType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("tick_count", T.IntegerType()),
    T.StructField("avg_spread", PRICE),
    T.StructField("run_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])
BAR_1M_COLUMNS = ["symbol", "bucket_ts", "open", "high", "low", "close",
                  "tick_count", "avg_spread", "run_id"]

BARS_15M = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bucket_ts", T.TimestampType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("source_bar_count", T.IntegerType()),
    T.StructField("tick_count", T.IntegerType()),
    T.StructField("avg_spread", PRICE),
    T.StructField("run_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])
ROLLUP_COLUMNS = ["symbol", "bucket_ts", "open", "high", "low", "close",
                  "source_bar_count", "tick_count", "avg_spread", "run_id"]

# Quotes a stream has delivered, with the micro-batch that brought them.
STREAMED_QUOTES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("bid", PRICE),
    T.StructField("ask", PRICE),
    T.StructField("batch_id", T.LongType()),
])

# The highest arrival number that a load without its own numbers was given.
GIVEN_NUMBERS = T.StructType([T.StructField("last_seq", T.LongType())])

# Audit figures of one symbol in one slice of time.
TICK_SKETCHES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("tick_count", T.LongType()),
    T.StructField("spreads", T.BinaryType()),
    T.StructField("prices", T.BinaryType()),
])

HEARD_SYMBOLS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("last_heard", T.TimestampType()),
    T.StructField("last_ts", T.TimestampType()),
    T.StructField("last_alarm", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

SILENCE_ALARMS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("silent_since", T.TimestampType()),
    T.StructField("alarm_at", T.TimestampType()),
    T.StructField("last_ts", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

# First arrivals in quarter-hours that a stream of bars has not closed yet.
OPEN_TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("bid", PRICE),
    T.StructField("ask", PRICE),
    T.StructField("batch_id", T.LongType()),
])

WINDOWED_BARS = T.StructType([
    T.StructField("bar_minutes", T.IntegerType()),
    *[f for f in BARS_15M.fields if f.name in ROLLUP_COLUMNS],
    T.StructField("batch_id", T.LongType()),
])

QUOTE_SLICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("_slice", T.LongType()),
    T.StructField("tick_count", T.LongType()),
    T.StructField("slice_first", T.TimestampType()),
    T.StructField("slice_last", T.TimestampType()),
    T.StructField("min_bid", PRICE),
    T.StructField("max_ask", PRICE),
    T.StructField("spread_total", T.DecimalType(29, 8)),
    T.StructField("spread_count", T.LongType()),
    T.StructField("duplicate_identity_groups", T.LongType()),
    T.StructField("bad_tick_count", T.LongType()),
    T.StructField("gaps", T.ArrayType(T.StructType([
        T.StructField("previous_ts", T.TimestampType()),
        T.StructField("current_ts", T.TimestampType()),
    ]))),
])

FEED_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_received", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("notes", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

AUDIT_LOG = T.StructType([
    T.StructField("audit_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("audit_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("issue_count", T.LongType()),
    T.StructField("details", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

COMPONENT_LOG = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("component_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("last_success_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

GAP_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("session_start_minute", T.IntegerType()),
    T.StructField("session_end_minute", T.IntegerType()),
    T.StructField("threshold_seconds", T.DoubleType()),
])

QUALITY_LIMITS = T.StructType([
    T.StructField("limit_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("max_duplicate_groups", T.LongType()),
    T.StructField("max_bad_ticks", T.LongType()),
    T.StructField("max_gaps", T.LongType()),
])

# Input tables of a quote store, by the file name they are kept under.
INPUT_TABLES = {
    "quotes": QUOTES,
    "backup_quotes": QUOTES,
    "resent_quotes": QUOTES,
    "feed_runs": FEED_RUNS,
    "minute_bars": BARS_1M,
    "published_bars": BARS_1M,
    "quarter_bars": BARS_15M,
    "audit_log": AUDIT_LOG,
    "component_log": COMPONENT_LOG,
    "gap_rules": GAP_RULES,
    "quality_limits": QUALITY_LIMITS,
}
