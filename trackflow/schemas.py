"""Explicit schemas for every table the library reads or writes.

No read infers a schema: the message log, archive, commits, trace files and
totals table all have fixed shapes.
"""

from pyspark.sql import types as T

# A record of the message log, in the shape of Spark's Kafka source.
ENVELOPE = T.StructType(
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

# The seven fields of one tracker reading.
READING_FIELDS = ("id", "lat", "lon", "speed", "protocol", "fuel", "metaData")

READING = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("fuel", T.IntegerType()),
        T.StructField("metaData", T.MapType(T.StringType(), T.StringType())),
    ]
)

# Decoded reading plus the position and time of its record.
POSITIONED_READING = T.StructType(
    list(READING.fields)
    + [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Typed archive: the reading, the batch's offset range, and the record position.
ARCHIVE = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("fuel", T.IntegerType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("fromOffset", T.LongType()),
        T.StructField("untilOffset", T.LongType()),
        T.StructField("kafkaPartition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
ARCHIVE_COLUMNS = tuple(f.name for f in ARCHIVE.fields)
ARCHIVE_PARTITIONS = ("topic", "kafkaPartition")

# The archive as an older job wrote it: offsets and partition as text.
LEGACY_ARCHIVE = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("fuel", T.IntegerType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("fromOffset", T.StringType()),
        T.StructField("untilOffset", T.StringType()),
        T.StructField("kafkaPartition", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)
LEGACY_COLUMNS = tuple(f.name for f in LEGACY_ARCHIVE.fields)

CONSUMER_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

TRACE_FILES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

TRACE_MANIFEST = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("protocol", T.StringType()),
    ]
)

PROTOCOL_ROUTES = T.StructType(
    [
        T.StructField("protocol", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("port", T.IntegerType()),
    ]
)

# One element of a trace file.
TRACE_ELEMENT = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("fuel", T.IntegerType()),
    ]
)

# The expiring totals table.
TOTALS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)
TOTALS_COLUMNS = tuple(f.name for f in TOTALS.fields)

QUARANTINE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)
