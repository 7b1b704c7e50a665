"""Declared schemas and column orders of the job's tables."""

from pyspark.sql import types as T

#: The tracker's event log as stored: every field nullable text, the shop id nested in ``info``.
TRACKING_LOG_FIELDS = [
    T.StructField("maid", T.StringType()),
    T.StructField("info", T.StructType([T.StructField("siteseq", T.StringType())])),
    T.StructField("userid", T.StringType()),
    T.StructField("custid", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("logtype", T.StringType()),
    T.StructField("custom", T.StringType()),
]
TRACKING_LOG_SCHEMA = T.StructType(TRACKING_LOG_FIELDS + [T.StructField("yyyymm", T.StringType())])
#: The log without its month folder column, as files inside a ``yyyymm=`` folder hold it.
TRACKING_LOG_FILE_SCHEMA = T.StructType(list(TRACKING_LOG_FIELDS))

#: Product catalogue columns; every one is handled as text once read.
CATALOG_COLUMNS = [
    "SHOPPING_ID", "INTG_ID", "ITEM_CODE", "ITEM_NAME",
    "CAT1", "CAT2", "CAT3", "CAT4",
    "INTG_CAT1", "INTG_CAT2", "INTG_CAT3", "INTG_CAT4",
]
#: The eleven product columns an activity row takes from the catalogue.
PRODUCT_COLUMNS = CATALOG_COLUMNS[1:]

#: Columns of a routed event (after payload extraction).
ROUTED_COLUMNS = ["maid", "siteseq", "userid", "timestamp", "logtype", "productCode", "productName"]

#: Columns of a line item: one product of one routed event.
LINE_ITEM_COLUMNS = [
    "maid", "siteseq", "userid", "transaction_date", "transaction_time",
    "logtype", "productCode", "productName",
]

#: Line items after identity resolution (``maid`` folded into ``userid``).
RESOLVED_COLUMNS = [
    "userid", "siteseq", "transaction_date", "transaction_time",
    "logtype", "productCode", "productName",
]

#: The sixteen columns of the activity table, in output order.
ACTIVITY_COLUMNS = [
    "USER_ID", "SHOPPING_ID", "TRANSACTION_DATE", "TRANSACTION_TIME", "LOG_TYPE",
] + PRODUCT_COLUMNS

ACTIVITY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ACTIVITY_COLUMNS])

#: The event types the job routes; anything else (other casing, spaces, NULL) is dropped.
ROUTED_EVENT_TYPES = ["login", "purchase", "cart", "view"]
