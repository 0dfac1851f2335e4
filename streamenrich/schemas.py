"""Record shapes of the two topics and their payloads, declared by hand and applied on read.

Every field is nullable; missing fields become null and undeclared ones are ignored. Numbers and
dates stay text in these declared shapes, as the published feed carries them.
"""

from pyspark.sql import types as T

# Change envelope published for every key-value server write. The lower-case copy of the entry
# array (zsetEntries) is deliberately not declared: the entry array is read from zSetEntries only.
ENTRY = T.StructType([
    T.StructField("element", T.StringType()),
    T.StructField("score", T.StringType()),
])

ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("expiredType", T.StringType()),
    T.StructField("expiredValue", T.StringType()),
    T.StructField("existType", T.StringType()),
    T.StructField("ch", T.StringType()),
    T.StructField("incr", T.BooleanType()),
    T.StructField("zSetEntries", T.ArrayType(ENTRY)),
])

# Customer profile, the base64 member of a write to the Customer set.
PROFILE = T.StructType([
    T.StructField("customerName", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("birthDay", T.StringType()),
])

# Risk-score event of the risk topic.
RISK_EVENT = T.StructType([
    T.StructField("customer", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("riskDate", T.StringType()),
])

# Envelope fields read with their JSON types, for the typed landing table.
TYPED_ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("expiredType", T.StringType()),
    T.StructField("expiredValue", T.StringType()),
    T.StructField("existType", T.StringType()),
    T.StructField("ch", T.BooleanType()),
    T.StructField("incr", T.BooleanType()),
    T.StructField("zSetEntries", T.ArrayType(T.StructType([
        T.StructField("element", T.StringType()),
        T.StructField("score", T.StringType()),
    ]))),
])

# Enriched record published to the output topic, all fields text, in this order.
ENRICHED = T.StructType([
    T.StructField("customer", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("birthYear", T.StringType()),
])

# Landed topic record: the Kafka source's columns.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

STEP_TAP = T.StructType([
    T.StructField("tap_id", T.LongType()),
    T.StructField("test_id", T.LongType()),
    T.StructField("customer", T.StringType()),
    T.StructField("step_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])
