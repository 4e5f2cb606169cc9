"""Streaming jobs over the orders feed.

The feed arrives as files in a drop folder; ``read_order_stream`` reads it with the
declared schema. Every job keeps its progress in a checkpoint folder, so stopping and
starting it again with the same checkpoint resumes where it stopped. By default a job
processes what has arrived and stops (``availableNow``); with ``interval`` it keeps
running and returns the query handle:

* enriched rows go to a Parquet file sink, whose commit log makes each micro-batch's files
  visible exactly once;
* de-duplicated rows are appended per micro-batch, without those already stored;
* results that change (the latest version of an order, running aggregates) are merged
  per micro-batch into a day-partitioned table keyed by their key. The merge is
  idempotent, so a micro-batch replayed after a failure leaves the same table.

Streaming state is bounded by watermarks: aggregates forget windows that are 14 days of
order time behind the newest order seen. De-duplication keeps no state beside its table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermart import schemas
from ordermart.functions import delivered, flagged_late
from ordermart.operators.enrich import enrich_orders, with_day
from ordermart.plans.incremental import create_keyed_table, days_of, merge_by_key, rows_on_days
from ordermart.plans.sizing import fits_broadcast
from ordermart.plans.storage import read_by_day

DATABASE = "delivery_streams"
LATE_ORDERS_ALLOWED = "14 days"


def event_time(ts: str) -> F.Column:
    """A zoned event-time column for watermarks, from a zone-less timestamp.

    The wall-clock time is read as UTC and floored to the second, so the result does not
    depend on the session time zone, and its hourly and daily windows are exactly the
    hours and days of the zone-less value.
    """
    return F.timestamp_seconds(F.unix_timestamp(F.col(ts)))


def read_order_stream(spark: SparkSession, source: str, files_per_batch: int = 8) -> DataFrame:
    """The orders feed as a stream of Parquet drop files under ``source``."""
    return (spark.readStream.schema(schemas.ORDERS)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(source))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything present, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _start(writer, interval: str | None, path: str | None = None) -> StreamingQuery | None:
    """Run until caught up (``interval`` None) or keep running every ``interval``
    (for example ``"5 minutes"``) and return the running query."""
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    query = writer.start(path) if path else writer.start()
    if interval is not None:
        return query
    run_until_caught_up(query)
    return None


def enrich_to_table(spark: SparkSession, source: str, restaurants: DataFrame, sink: str,
                    checkpoint: str, interval: str | None = None) -> StreamingQuery | None:
    """Enrich every order row as it arrives and append it to a day-partitioned table."""
    small = fits_broadcast(restaurants.select("restaurant_id", "name", "cuisine"))
    rows = enrich_orders(read_order_stream(spark, source), restaurants, broadcast=small)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("dt"))
    return _start(writer, interval, sink)


DEDUPLICATED = T.StructType(schemas.ORDERS.fields + [T.StructField("arrived_on", T.DateType())])


def dedup_to_table(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   interval: str | None = None) -> StreamingQuery | None:
    """Store each received order version once: copies with the same order id and ingestion
    time are dropped, however late they come.

    The table is partitioned by ingestion day (``arrived_on``). Each micro-batch is compared
    with the stored rows of its own days, so a batch that is replayed adds only what is missing.
    """
    key = ["order_id", "ingested_at"]

    def append(batch: DataFrame, batch_id: int) -> None:
        days = days_of(batch.select(F.to_date("ingested_at").alias("arrived_on")), "arrived_on")
        stored = rows_on_days(read_by_day(spark, sink, DEDUPLICATED), days, "arrived_on")
        # The ingestion time holds the day, so rows stay where dropping copies has put them.
        rows = batch.dropDuplicates(key)
        new = rows.join(stored, [rows[c].eqNullSafe(stored[c]) for c in key], "left_anti")
        (new.withColumn("arrived_on", F.to_date("ingested_at"))
         .write.mode("append").partitionBy("arrived_on").parquet(sink))

    spark.createDataFrame([], DEDUPLICATED).write.mode("append").partitionBy("arrived_on").parquet(sink)
    return _start(read_order_stream(spark, source).writeStream.foreachBatch(append)
                  .option("checkpointLocation", checkpoint), interval)


def _merge_each_batch(spark: SparkSession, path: str, schema: T.StructType, key: list[str],
                      qualified: str, version: str | None, transform=None, day: str = "dt",
                      day_in_key: bool = False):
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(spark, batch, path, schema, key, qualified, version, transform, day,
                     day_in_key)
    return merge


LATEST_STATUS = T.StructType(schemas.ORDERS.fields + [T.StructField("dt", T.DateType())])


def latest_status_to_table(spark: SparkSession, source: str, path: str, checkpoint: str,
                           table: str | None = None, interval: str | None = None) -> DataFrame:
    """Keep a table with the latest received version of every order, upserted per
    micro-batch. Returns the table's current rows (feed columns)."""
    table = table or f"latest_orders_{uuid.uuid4().hex[:8]}"
    qualified = create_keyed_table(spark, LATEST_STATUS, path, DATABASE, table)
    merge = _merge_each_batch(spark, path, LATEST_STATUS, ["order_id"], qualified,
                              "ingested_at", with_day)
    _start(read_order_stream(spark, source).writeStream
           .foreachBatch(merge).option("checkpointLocation", checkpoint), interval)
    return read_by_day(spark, path, LATEST_STATUS).drop("dt")


def _delivered_stream(spark: SparkSession, source: str) -> DataFrame:
    return (read_order_stream(spark, source)
            .where(delivered() & F.col("order_ts").isNotNull())
            .withColumn("_event", event_time("order_ts"))
            .withWatermark("_event", LATE_ORDERS_ALLOWED))


HOURLY_GMV = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("delivered_orders", T.LongType()),
    T.StructField("gmv", T.DecimalType(28, 2)),
    T.StructField("dt", T.DateType()),
])


def hourly_gmv_to_table(spark: SparkSession, source: str, path: str, checkpoint: str,
                        table: str | None = None, interval: str | None = None) -> DataFrame:
    """Delivered orders and value per city and hour of order time, kept up to date per
    micro-batch in a table partitioned by the window's day."""
    ts = F.col("order_ts")
    hour_start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                      F.lit(0), F.lit(0))
    windows = (_delivered_stream(spark, source)
               .groupBy("city", F.window("_event", "1 hour"), hour_start.alias("window_start"))
               .agg(F.count(F.lit(1)).alias("delivered_orders"),
                    F.sum("order_value").cast("decimal(28,2)").alias("gmv"))
               .select("city", "window_start",
                       (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                       "delivered_orders", "gmv", F.to_date("window_start").alias("dt")))
    table = table or f"city_hourly_gmv_{uuid.uuid4().hex[:8]}"
    qualified = create_keyed_table(spark, HOURLY_GMV, path, DATABASE, table)
    merge = _merge_each_batch(spark, path, HOURLY_GMV, ["city", "window_start"], qualified, None,
                              day_in_key=True)
    _start(windows.writeStream.outputMode("update").foreachBatch(merge)
           .option("checkpointLocation", checkpoint), interval)
    return read_by_day(spark, path, HOURLY_GMV).drop("dt")


CITY_DAY_LATE = T.StructType([
    T.StructField("dt", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("delivered_orders", T.LongType()),
    T.StructField("late_orders", T.LongType()),
    T.StructField("late_rate", T.DoubleType()),
])


def city_day_late_rate_to_table(spark: SparkSession, source: str, path: str, checkpoint: str,
                                table: str | None = None, interval: str | None = None) -> DataFrame:
    """Late-delivery rate per city and order day, kept up to date per micro-batch."""
    days = (_delivered_stream(spark, source)
            .groupBy("city", F.window("_event", "1 day"), F.to_date("order_ts").alias("dt"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count_if(flagged_late()).alias("late_orders"))
            .select("dt", "city", "delivered_orders",
                    "late_orders",
                    (F.col("late_orders") / F.col("delivered_orders")).alias("late_rate")))
    table = table or f"city_day_late_rate_{uuid.uuid4().hex[:8]}"
    qualified = create_keyed_table(spark, CITY_DAY_LATE, path, DATABASE, table)
    merge = _merge_each_batch(spark, path, CITY_DAY_LATE, ["dt", "city"], qualified, None,
                              day_in_key=True)
    _start(days.writeStream.outputMode("update").foreachBatch(merge)
           .option("checkpointLocation", checkpoint), interval)
    return read_by_day(spark, path, CITY_DAY_LATE)
