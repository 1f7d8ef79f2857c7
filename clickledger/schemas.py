"""Schemas of the activity record, the message envelope and the stored tables.

Schemas are always passed explicitly; nothing here is inferred from data.
"""

from pyspark.sql import types as T

# Activity fields as they travel on the wire (JSON names, in record order).
WIRE_FIELDS = [
    ("timeStamp", T.LongType()),
    ("productId", T.IntegerType()),
    ("userId", T.IntegerType()),
    ("referrer", T.StringType()),
    ("retailPrice", T.IntegerType()),
    ("productDiscountPct", T.IntegerType()),
    ("cartDiscountPct", T.IntegerType()),
    ("actionCode", T.IntegerType()),
    ("marginPct", T.IntegerType()),
]
WIRE_NAMES = [name for name, _ in WIRE_FIELDS]
NUMERIC_WIRE_NAMES = [name for name, dtype in WIRE_FIELDS if not isinstance(dtype, T.StringType)]

ACTIVITY_WIRE = T.StructType([T.StructField(n, t) for n, t in WIRE_FIELDS])

# Wire name -> column name of the activity table (camelCase to snake_case).
STORE_COLUMN = {
    "timeStamp": "time_stamp",
    "productId": "product_id",
    "userId": "user_id",
    "referrer": "referrer",
    "retailPrice": "retail_price",
    "productDiscountPct": "product_discount_pct",
    "cartDiscountPct": "cart_discount_pct",
    "actionCode": "action_code",
    "marginPct": "margin_pct",
}
STORE_COLUMNS = [STORE_COLUMN[n] for n in WIRE_NAMES]
ACTIVITY_KEY = ["product_id", "time_stamp"]

ACTIVITY_STORE = T.StructType(
    [
        T.StructField(STORE_COLUMN[n], T.StringType() if n == "referrer" else T.LongType())
        for n in WIRE_NAMES
    ]
)

# A subset of the columns a Kafka source delivers, plus broker time.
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
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
MESSAGE_ID = ["topic", "partition", "offset"]

LEDGER = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.LongType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

SHOPPER_ACTIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("time_stamp", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("seen_referrer", T.StringType()),
        T.StructField("has_coupon", T.BooleanType()),
        T.StructField("seen_action", T.IntegerType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("price_seed", T.LongType()),
        T.StructField("product_name", T.StringType()),
    ]
)

ACTIVITY_LINES = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line", T.StringType())]
)

TABLES = {
    "activity_messages": ENVELOPE,
    "activity_store": ACTIVITY_STORE,
    "offset_ledger": LEDGER,
    "shopper_actions": SHOPPER_ACTIONS,
    "product_catalog": PRODUCT_CATALOG,
    "activity_lines": ACTIVITY_LINES,
}

# Defaults of the ingest deployment.
MAIN_TOPIC = "retail.activity"
EARLIEST = -2
LATEST = -1
