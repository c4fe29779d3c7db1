"""Fixed schemas of the stored tables and of the frames derived from them."""

from pyspark.sql import types as T

RAW_ACTIONS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

ID_LIST = T.ArrayType(T.LongType())

CLEAN_ACTIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.TimestampType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", ID_LIST),
        T.StructField("order_product_ids", ID_LIST),
        T.StructField("pay_category_ids", ID_LIST),
        T.StructField("pay_product_ids", ID_LIST),
        T.StructField("city_id", T.LongType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

AD_CLICK_LOG = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

AD_BLACKLIST = T.StructType([T.StructField("user_id", T.LongType())])

PERSON = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("addr", T.StringType()),
    ]
)

PROFILE_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

# What a day's run stores of the sessions that the day touched.
SESSION_STATES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("visit_length", T.LongType()),
        T.StructField("step_length", T.LongType()),
        T.StructField("search_keywords", T.ArrayType(T.StringType())),
        T.StructField("click_category_ids", T.ArrayType(T.LongType())),
    ]
)

SESSION_COLUMNS = [
    "session_id",
    "user_id",
    "start_time",
    "end_time",
    "visit_length",
    "step_length",
]

PROFILE_COLUMNS = SESSION_COLUMNS + [
    "search_keywords",
    "click_category_ids",
    "age",
    "professional",
    "sex",
    "city",
]

AD_CLICK_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "event_time",
    "province",
    "city",
    "user_id",
    "ad_id",
]
