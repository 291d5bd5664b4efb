"""Record schemas and key definitions shared by every job.

An observation is one day of three opaque measures at one location.  The
date stays as three unchecked integers, exactly as producers send it, so a
day past the month end (a running counter) is kept as it arrives.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the observation record and of the keyed store.
OBSERVATION_COLUMNS = ("loc", "yyyy", "mm", "dd", "dr", "tg", "ug")

# Primary key of the keyed observation store: one row per location and day.
OBSERVATION_KEY = ("loc", "yyyy", "mm", "dd")

# The three measures fed to the scoring formulas.
MEASURES = ("dr", "tg", "ug")

OBSERVATION = T.StructType(
    [
        T.StructField("loc", T.StringType()),
        T.StructField("yyyy", T.IntegerType()),
        T.StructField("mm", T.IntegerType()),
        T.StructField("dd", T.IntegerType()),
        T.StructField("dr", T.DoubleType()),
        T.StructField("tg", T.DoubleType()),
        T.StructField("ug", T.DoubleType()),
    ]
)

# Envelope of a record on a message topic, as a Kafka source delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Position of a record in its topic; unique per delivered record.
MESSAGE_POSITION = ("topic", "partition", "offset")

# Order that decides which write of a key is the latest one.  The position
# breaks ties between records stamped in the same microsecond.
WRITE_ORDER = ("timestamp", "partition", "offset")

# A headerless yearly water-consumption CSV file.
CONSUMPTION = T.StructType(
    [
        T.StructField("Year", T.IntegerType()),
        T.StructField("Consumption", T.IntegerType()),
    ]
)

# The same two fields read as text, so that they can be checked strictly.
CONSUMPTION_TEXT = T.StructType(
    [
        T.StructField("Year", T.StringType()),
        T.StructField("Consumption", T.StringType()),
    ]
)

TOWN = T.StructType(
    [
        T.StructField("town_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("pop", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

SCORE = T.StructType(
    [
        T.StructField("loc", T.StringType()),
        T.StructField("yyyy", T.IntegerType()),
        T.StructField("mm", T.IntegerType()),
        T.StructField("dd", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)
