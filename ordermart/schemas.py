"""Declared schemas of the feeds and of the tables the jobs write."""

from pyspark.sql import types as T

# Feed table names inside a feed folder.
ORDERS_TABLE = "delivery_orders"
RESTAURANTS_TABLE = "restaurants"
CHANGES_TABLE = "restaurant_changes"

# Order statuses the source defines; only the exact spelling "DELIVERED" counts as delivered.
DELIVERED = "DELIVERED"
ORDER_STATUSES = ("DELIVERED", "CANCELLED", "REJECTED", "PLACED", "OUT_FOR_DELIVERY")

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("delivered_ts", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("order_value", T.DecimalType(18, 2)),
    T.StructField("late_delivery", T.IntegerType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("batch_dt", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RESTAURANTS = T.StructType([
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("cuisine", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("rating", T.DoubleType()),
])

RESTAURANT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("cuisine", T.StringType()),
    T.StructField("city", T.StringType()),
])

SILVER = T.StructType(ORDERS.fields + [
    T.StructField("dt", T.DateType()),
    T.StructField("restaurant_name", T.StringType()),
    T.StructField("cuisine", T.StringType()),
])

GOLD_KEYS = ["dt", "restaurant_id", "restaurant_name", "cuisine", "city"]

GOLD = T.StructType([
    T.StructField("dt", T.DateType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("restaurant_name", T.StringType()),
    T.StructField("cuisine", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("orders_delivered", T.LongType()),
    T.StructField("gmv", T.DecimalType(28, 2)),
    T.StructField("avg_delivery_mins", T.DoubleType()),
    T.StructField("late_count", T.LongType()),
    T.StructField("late_rate", T.DoubleType()),
    T.StructField("gmv_rounded", T.DecimalType(28, 2)),
])

CITY_DAY = T.StructType([
    T.StructField("dt", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("active_restaurants", T.LongType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_gmv", T.DecimalType(28, 2)),
    T.StructField("avg_delivery_time", T.DoubleType()),
])
