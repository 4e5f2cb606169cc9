"""Merge the many small files that daily appends leave in a day-partitioned table.

Only days with more files than their bytes need are rewritten. Their rows are first stored
beside the table, as in any other merge (``plans.incremental``), and then take the place of the
day. So a job that stops at any point leaves the table as it was, or leaves a stored copy that
the next run puts in place. Readers of the table never see the copy.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.plans.incremental import finish_merge, rows_on_days, stage_merge
from ordermart.plans.storage import read_by_day

log = logging.getLogger(__name__)

#: Bytes of a merged file. Merged rows can take less room than they did in small files, so this
#: leaves a margin to the 64 MB that a file has at least, but for one in each day.
FILE_BYTES = 256 << 20


def day_files(spark: SparkSession, path: str, day: str = "dt") -> DataFrame:
    """(day, files, bytes) of each day's data files, from the file listing alone."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").load(path).select("path", "length"))
    value = F.regexp_extract("path", f"/{day}=([^/]+)/[^/]*$", 1)
    return (listed.groupBy(F.try_to_date(value).alias(day))  # the missing day's folder has no date
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def packed(rows: DataFrame, files: dict, day: str = "dt") -> DataFrame:
    """``rows`` laid out so that a write by day makes no more than ``files[day]`` files for each day."""
    first, total = {}, 0
    for value, count in files.items():
        first[value], total = total, total + count
    known = [d for d in files if d is not None]
    plan = rows.sparkSession.createDataFrame(
        [(d, first[d], files[d]) for d in known], "_day date, _first int, _files int")
    columns = rows.columns
    rows = rows.join(F.broadcast(plan), rows[day] == plan["_day"], "left")
    slot = (F.coalesce("_first", F.lit(first.get(None, 0)))
            + F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in columns)), F.coalesce("_files", F.lit(files.get(None, 1)))))
    return rows.repartitionById(max(1, total), slot.cast("int")).select(*(F.col(f"`{c}`") for c in columns))


def compact_days(spark: SparkSession, path: str, schema: T.StructType, qualified_table: str,
                 day: str = "dt", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of every day; returns (day, files_before, files_after).

    No row changes, copies included, and no day ends with more files than before. A run that was
    stopped is finished first; running again on a merged table writes nothing.
    """
    # One row per day; the listing is gone once the files are merged, so it is read now.
    before = {r[day]: (r["files"], r["bytes"]) for r in day_files(spark, path, day).collect()}
    finish_merge(spark, path, schema, qualified_table, day)
    now = {r[day]: (r["files"], r["bytes"]) for r in day_files(spark, path, day).collect()}
    wanted = {d: -(-size // file_bytes) for d, (files, size) in now.items() if files > -(-size // file_bytes)}
    if wanted:
        stage_merge(rows_on_days(read_by_day(spark, path, schema), list(wanted), day), list(wanted), path, day)
        finish_merge(spark, path, schema, qualified_table, day, lambda rows: packed(rows, wanted, day))
    after = {r[day]: r["files"] for r in day_files(spark, path, day).collect()}
    log.info("merged %d of %d days", len(wanted), len(now))
    rows = [(d, before.get(d, (0, 0))[0], after.get(d, 0)) for d in {**before, **after}]
    return spark.createDataFrame(rows, T.StructType([
        T.StructField(day, T.DateType()), T.StructField("files_before", T.LongType()),
        T.StructField("files_after", T.LongType())]))


def compact_enriched_orders(spark: SparkSession, path: str, schema: T.StructType, qualified_table: str) -> DataFrame:
    """Merge the small files of the enriched orders table, and report per day its files and what it holds."""
    files = compact_days(spark, path, schema, qualified_table)
    held = read_by_day(spark, path, schema).groupBy(F.col("dt").alias("_dt")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
        F.sum("order_value").cast("decimal(28,2)").alias("order_value"))
    return held.join(F.broadcast(files), held["_dt"].eqNullSafe(files["dt"])).select(
        "dt", "rows", "orders", "order_value", "files_before", "files_after")
