"""Declared schemas of the raw inputs.

Reading with a declared schema skips the extra pass that inference costs and
fails early when a delivery changes shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

MARKET_EVENTS = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

CITY_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("skew_key", T.StringType()),
    T.StructField("date", T.DateType()),
])

AUDIO_FEATURES = ["danceability", "energy", "speechiness", "acousticness", "liveness", "valence"]

TRACKS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.IntegerType()),
    T.StructField("artists", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("speechiness", T.DoubleType()),
    T.StructField("acousticness", T.DoubleType()),
    T.StructField("instrumentalness", T.DoubleType()),
    T.StructField("liveness", T.DoubleType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("time_signature", T.IntegerType()),
])

DROP_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

CALL_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("call_region", T.StringType()),
    T.StructField("call_time", T.StringType()),
])

# Fields of one call-log CSV line as delivered; the header is
# "user_id,call_region, call_time" (with a space before the last name).
CALL_FILE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("call_region", T.StringType()),
    T.StructField("call_time", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

EVENT_TYPES_DAILY = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("distinct_customer_count", T.LongType()),
])

REGION_USER_COUNTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("count", T.LongType()),
])

TABLES = {
    "market_events": MARKET_EVENTS,
    "city_events": CITY_EVENTS,
    "tracks": TRACKS,
    "drop_files": DROP_FILES,
    "call_lines": CALL_LINES,
    "documents": DOCUMENTS,
}
