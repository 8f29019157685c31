"""Column layouts of the alert record and of the tables derived from it."""

from pyspark.sql import types as T

# The alert record fields, in record order.  Numbers are longs, text is strings.
ALERT_STRING_FIELDS = [
    "timestamp", "device_id", "protocol", "ip_type", "src_mac", "dest_mac",
    "src_ip", "dest_ip",
]
ALERT_FIELDS = [
    "timestamp", "device_id", "protocol", "ip_type", "src_mac", "dest_mac",
    "src_ip", "dest_ip", "src_port", "dst_port", "alert_msg", "classification",
    "priority", "sig_id", "sig_gen", "sig_rev",
]
ALERT_LONG_FIELDS = [
    "src_port", "dst_port", "classification", "priority", "sig_id", "sig_gen",
    "sig_rev",
]

RAW_ALERT = T.StructType(
    [T.StructField(name, T.LongType() if name in ALERT_LONG_FIELDS else T.StringType())
     for name in ALERT_FIELDS]
)
# Broker message layout (the Kafka source schema).
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Coordinates that identify one broker message.
MESSAGE_ID = ["topic", "partition", "offset"]

KEYED_TABLE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.IntegerType()),
])
