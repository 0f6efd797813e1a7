"""Declared schemas of the event logs and the small monitoring and experiment tables.

Reading with a declared schema keeps the jobs independent of what a writer happened to
infer, and lets streaming reads (which need a schema up front) share the same definition.
"""

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)

MESSAGE_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)

ALERTS_LOG = T.StructType(
    [
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("day_0_value", T.DoubleType()),
        T.StructField("day_1_value", T.DoubleType()),
        T.StructField("day_7_value", T.DoubleType()),
        T.StructField("day_1_diff", T.DoubleType()),
        T.StructField("day_7_diff", T.DoubleType()),
        T.StructField("slice", T.StringType()),
        T.StructField("group_level", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("is_alert", T.IntegerType()),
    ]
)

ALERT_LOG_KEY = ["time", "slice", "group_level", "metric"]

ALERT_OWNERS = T.StructType(
    [
        T.StructField("scope", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("owner", T.StringType()),
    ]
)

ALERT_LINKS = T.StructType(
    [
        T.StructField("slice", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

EXPERIMENT_PAIRS = T.StructType(
    [
        T.StructField("exp_id", T.LongType()),
        T.StructField("exp_name", T.StringType()),
        T.StructField("control_group", T.IntegerType()),
        T.StructField("treatment_group", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

DAILY_ROLLUP = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("messages_sent", T.LongType()),
        T.StructField("users_sent", T.LongType()),
        T.StructField("messages_received", T.LongType()),
        T.StructField("users_received", T.LongType()),
    ]
)

SCHEMAS = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "alerts_log": ALERTS_LOG,
    "alert_owners": ALERT_OWNERS,
    "alert_links": ALERT_LINKS,
    "experiment_pairs": EXPERIMENT_PAIRS,
    "rollup_history": DAILY_ROLLUP,
}
