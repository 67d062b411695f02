"""Fixed schemas: the wire layout of a topic log and the three payloads.

Schemas are never inferred.  The payload types mirror the application's
value classes: product ``(id, name, stock)``, risk product (the same plus
``trendProduct``) and user event ``(userId, eventType, cardId)``.
"""

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# Columns of Spark's Kafka source; exported logs use the same layout.
WIRE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

COMMITS = T.StructType([
    T.StructField("application_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
])

STORE_SNAPSHOT = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("stock", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Payload fields by kind: "text" fields take a JSON string (a number or
# boolean gives its text), "int32" is a Java int, "flag" a Java boolean.
PRODUCT_FIELDS = (("id", "text"), ("name", "text"), ("stock", "int32"))
RISK_FIELDS = PRODUCT_FIELDS + (("trendProduct", "flag"),)
USER_EVENT_FIELDS = (("userId", "text"), ("eventType", "text"), ("cardId", "text"))

# Topic names of the application.
PRODUCT_TOPIC = "bo-product"
USER_TOPIC = "user-events"
RISK_TOPIC = "product-risk"
FRAUD_TOPIC = "fraud-monitoring"
APPLICATION_ID = "product-streams-app"

# Threshold below which a product is low on stock.
LOW_STOCK_BELOW = 10
# The masked card number written in place of any card.
CARD_MASK = "****"
