"""Analytics over orders, their latest versions and the daily metrics.

Patterns used for scale:
* exact percentiles and medians come from a histogram (one row per group and distinct
  value) whose running counts are split into value bands, so no window runs over all
  rows or all distinct values of a group;
* ranks inside a large group are split into value bands: a band's offset is the number
  of rows in higher bands, and rows are ranked only within their band;
* shares divide by a group total computed with a group-by and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import day_of, delivered, delivery_seconds, flagged_late, mean_minutes
from ordermart.plans.sizing import broadcast_if_small
from ordermart.schemas import ORDER_STATUSES
from ordermart.session import cut_lineage


def cancellation_rate_by_restaurant(latest: DataFrame) -> DataFrame:
    """Share of each restaurant's orders whose latest status is CANCELLED or REJECTED."""
    return (latest.where(F.col("restaurant_id").isNotNull())
            .groupBy("restaurant_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
                 F.count_if(F.col("status") == "REJECTED").alias("rejected"))
            .withColumn("cancel_rate",
                        (F.col("cancelled") + F.col("rejected")) / F.col("orders")))


def hourly_order_profile(latest: DataFrame) -> DataFrame:
    """Orders placed and delivered per city and hour of day, each order once."""
    return (latest.where(F.col("order_ts").isNotNull())
            .groupBy("city", F.hour("order_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(delivered()).alias("delivered_orders")))


def peak_hour_per_city(profile: DataFrame) -> DataFrame:
    """The hour with the most delivered orders per city; ties go to the smallest hour."""
    best = F.max(F.struct(F.col("delivered_orders"), (-F.col("hour")).alias("neg_hour")))
    return (profile.groupBy("city").agg(best.alias("_b"))
            .select("city", (-F.col("_b.neg_hour")).cast("int").alias("peak_hour"),
                    F.col("_b.delivered_orders").alias("delivered_orders")))


def status_mix_by_day(latest: DataFrame) -> DataFrame:
    """Per order day, orders by latest status, one column per status."""
    status = F.col("status")
    named = {s.lower(): F.count_if(status == s).alias(s.lower()) for s in ORDER_STATUSES}
    return (latest.groupBy(day_of("order_ts").alias("dt"))
            .agg(*named.values(),
                 F.count_if(status.isNotNull() & ~status.isin(*ORDER_STATUSES)).alias("other_spelling"),
                 F.count_if(status.isNull()).alias("null_status"),
                 F.count(F.lit(1)).alias("total")))


def payment_mix_by_city(latest: DataFrame) -> DataFrame:
    """Share of delivered orders by normalised payment method in each city."""
    payment = F.coalesce(F.upper(F.trim("payment_method")), F.lit("UNKNOWN"))
    counts = (latest.where(delivered())
              .groupBy("city", payment.alias("payment"))
              .agg(F.count(F.lit(1)).alias("orders")))
    totals = counts.groupBy(F.col("city").alias("_city")).agg(F.sum("orders").alias("_total"))
    return (counts.join(totals, counts["city"].eqNullSafe(totals["_city"]))
            .select("city", "payment", "orders",
                    (F.col("orders") / F.col("_total")).alias("share")))


def notes_length_profile(latest: DataFrame) -> DataFrame:
    """How often notes are left per city and how long they are, in code points."""
    notes = F.col("notes")
    length = F.length(notes)
    blank = F.regexp_replace(notes, r"(?U)^\s+|\s+$", "") == ""
    return latest.groupBy("city").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(notes.isNotNull() & ~blank).alias("with_notes"),
        F.avg(length).alias("avg_note_chars"),
        F.max(length).cast("int").alias("max_note_chars"),
        F.count_if(length > 1000).alias("long_notes"),
    )


def order_value_histogram(orders: DataFrame, width: int = 100) -> DataFrame:
    """Delivered orders and value per bucket of ``width`` currency units."""
    start = (F.floor(F.col("order_value") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (orders.where(delivered() & F.col("order_value").isNotNull())
            .groupBy(start.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_value").cast("decimal(28,2)").alias("gmv")))


def delivery_band(seconds: Column, step_mins: int = 10, top_mins: int = 120) -> Column:
    """'missing', 'negative', '0-10', ..., or 'top+' for a duration in whole seconds."""
    low = (F.floor(seconds / F.lit(step_mins * 60)) * F.lit(step_mins)).cast("bigint")
    return (F.when(seconds.isNull(), F.lit("missing"))
            .when(seconds < 0, F.lit("negative"))
            .when(seconds >= top_mins * 60, F.lit(f"{top_mins}+"))
            .otherwise(F.concat(low.cast("string"), F.lit("-"),
                                (low + F.lit(step_mins)).cast("string"))))


def delivery_duration_buckets(orders: DataFrame) -> DataFrame:
    """Delivered rows per delivery-time band, with how many the source flags late."""
    return (orders.where(delivered())
            .groupBy(delivery_band(delivery_seconds()).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(flagged_late()).alias("late_flagged")))


def flag_vs_threshold(orders: DataFrame, late_after_mins: float = 30) -> DataFrame:
    """Per city, the source's late flag against the delivery-time rule."""
    seconds = delivery_seconds()
    flag = F.coalesce(flagged_late(), F.lit(False))
    over = seconds > F.lit(float(late_after_mins) * 60.0)
    return (orders.where(delivered() & seconds.isNotNull())
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(flag).alias("flag_late"),
                 F.count_if(over).alias("over_30"),
                 F.count_if(flag & over).alias("both"),
                 F.count_if(flag & ~over).alias("flag_only"),
                 F.count_if(over & ~flag).alias("threshold_only")))


def _value_band(value: Column, bands_per_doubling: int = 8) -> Column:
    """A band number that never decreases as ``value`` grows (negative values included)."""
    v = value.cast("double")
    magnitude = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(bands_per_doubling))
    return (F.signum(v) * magnitude).cast("long")


def _histogram(df: DataFrame, group: str, value: Column) -> DataFrame:
    """(group, v, n, cum, total): counts per distinct value with running counts.

    The running count is split by value bands: a band's offset is the count of all lower
    bands of the group (a window over bands only), plus a running count inside the band,
    so no single task orders all distinct values of a large group.
    """
    hist = cut_lineage(df.groupBy(group, value.alias("v")).agg(F.count(F.lit(1)).alias("n")))
    banded = hist.withColumn("_band", _value_band(F.col("v")))
    bands = banded.groupBy(group, "_band").agg(F.sum("n").alias("_band_n"))
    lower = Window.partitionBy(group).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    offsets = bands.select(
        F.col(group).alias("_g"), F.col("_band").alias("_b"),
        F.coalesce(F.sum("_band_n").over(lower), F.lit(0)).alias("_offset"),
        F.sum("_band_n").over(whole).alias("total"))
    same = banded[group].eqNullSafe(offsets["_g"]) & (banded["_band"] == offsets["_b"])
    inside = Window.partitionBy(group, "_band").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    return (banded.join(offsets, same)
            .withColumn("cum", F.col("_offset") + F.sum("n").over(inside))
            .drop("_band", "_offset", "_g", "_b"))


def _value_at_rank(rank: Column, name: str) -> Column:
    """Aggregate: the smallest value whose running count reaches ``rank``."""
    return F.min(F.when(F.col("cum") >= rank, F.col("v"))).alias(name)


def percentiles_by(df: DataFrame, group: str, value: Column,
                   percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group``.

    ``percents`` maps output names to whole percents; the target rank is ceil(p n / 100),
    computed on integers.
    """
    hist = _histogram(df.where(value.isNotNull()), group, value)
    targets = {k: F.floor((F.col("total") * F.lit(p) + F.lit(99)) / F.lit(100)) for k, p in percents.items()}
    return hist.groupBy(group).agg(
        F.max("total").alias("n"),
        *[_value_at_rank(t, k) for k, t in targets.items()])


def delivery_time_percentiles_by_city(orders: DataFrame) -> DataFrame:
    """Exact p50, p90, p99 of delivery minutes per city (whole-second durations)."""
    seconds = delivery_seconds()
    pct = percentiles_by(orders.where(delivered()), "city", seconds,
                         {"p50": 50, "p90": 90, "p99": 99})
    return pct.select("city", F.col("n").alias("deliveries"),
                      *[(F.col(k) / F.lit(60.0)).alias(k) for k in ("p50", "p90", "p99")])


def median_by(df: DataFrame, group: str, value: Column, count_name: str,
              median_name: str) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle values."""
    hist = _histogram(df.where(value.isNotNull()), group, value)
    low_rank = F.floor((F.col("total") + F.lit(1)) / F.lit(2))
    high_rank = F.floor(F.col("total") / F.lit(2)) + F.lit(1)
    agg = hist.groupBy(group).agg(
        F.max("total").alias(count_name),
        _value_at_rank(low_rank, "_lo"),
        _value_at_rank(high_rank, "_hi"))
    return agg.select(group, count_name,
                      ((F.col("_lo") + F.col("_hi")) / F.lit(2)).cast("double").alias(median_name))


def restaurant_lifetime_metrics(orders: DataFrame) -> DataFrame:
    """Whole-period totals per restaurant over delivered rows."""
    day = day_of("order_ts")
    return (orders.where(delivered() & F.col("restaurant_id").isNotNull())
            .groupBy("restaurant_id")
            .agg(F.min(day).alias("first_dt"), F.max(day).alias("last_dt"),
                 F.count_distinct(day).alias("active_days"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum("order_value").cast("decimal(28,2)").alias("gmv"),
                 mean_minutes(delivery_seconds()).alias("avg_delivery_mins"),
                 F.count_if(flagged_late()).alias("late_orders")))


def gmv_rollup_city_cuisine(gold: DataFrame) -> DataFrame:
    """Order value and orders by (city, cuisine), per city, and overall."""
    rolled = gold.rollup("city", "cuisine").agg(
        F.sum("gmv").alias("gmv"), F.sum("orders_delivered").alias("orders"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "city_cuisine")
             .when(F.col("_gid") == 1, "city").otherwise("all"))
    return rolled.select(level.alias("level"), "city", "cuisine", "gmv", "orders")


def rank_desc_in_group(df: DataFrame, group: str, value: str, out: str,
                       bands_per_doubling: int = 8) -> DataFrame:
    """Add ``out`` = 1 + rows of the same group with a strictly greater ``value``
    (non-negative, not NULL).

    Rows are split into bands of ``value`` on a log scale. A band's offset is the number
    of rows of the group in higher bands (a window over bands only), and the rank
    inside a band is a window over that band's rows, so no task holds a whole group.
    """
    band = F.floor(F.log2(F.col(value).cast("double") + F.lit(1.0)) * F.lit(bands_per_doubling)).cast("long")
    banded = df.withColumn("_band", band)
    sizes = banded.groupBy(group, "_band").agg(F.count(F.lit(1)).alias("_size"))
    higher = Window.partitionBy(group).orderBy(F.desc("_band")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(higher), F.lit(0)))
    within = Window.partitionBy(group, "_band").orderBy(F.desc(value))
    ranked = (banded.join(offsets.drop("_size"), [group, "_band"])
              .withColumn(out, (F.col("_offset") + F.rank().over(within)).cast("int")))
    return ranked.drop("_band", "_offset")


def restaurant_gmv_share_in_city(gold: DataFrame) -> DataFrame:
    """Each restaurant's share of its city's order value and its rank in the city."""
    per = (gold.where(F.col("restaurant_id").isNotNull() & F.col("city").isNotNull())
           .groupBy("city", "restaurant_id")
           .agg(F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(38,2)").alias("gmv")))
    per = cut_lineage(per)  # read three times below
    totals = broadcast_if_small(per.groupBy(F.col("city").alias("_city")).agg(F.sum("gmv").alias("_total")))
    shared = (per.join(totals, per["city"] == totals["_city"])
              .withColumn("share", F.when(F.col("_total") != 0,
                                          F.col("gmv").cast("double") / F.col("_total").cast("double")))
              .drop("_city", "_total"))
    ranked = rank_desc_in_group(shared, "city", "gmv", "rank_in_city")
    return ranked.select("city", "restaurant_id", "gmv", "share", "rank_in_city")


def city_concentration(shares: DataFrame) -> DataFrame:
    """Per city: restaurants, the largest share, and the Herfindahl index."""
    return shares.groupBy("city").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.max("share").alias("top_share"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"))


def late_rate_smoothed(gold: DataFrame, overall_rate: float, prior_orders: int = 20) -> DataFrame:
    """Late rate per restaurant shrunk toward ``overall_rate`` with ``prior_orders``."""
    per = (gold.where(F.col("restaurant_id").isNotNull())
           .groupBy("restaurant_id")
           .agg(F.sum("orders_delivered").alias("delivered"),
                F.sum("late_count").alias("late")))
    prior = F.lit(float(prior_orders))
    return per.select(
        "restaurant_id", "delivered", "late",
        (F.col("late") / F.col("delivered")).alias("raw_rate"),
        ((F.col("late") + prior * F.lit(overall_rate)) / (F.col("delivered") + prior)).alias("smoothed_rate"))


def overall_late_rate(gold: DataFrame) -> DataFrame:
    """One row: late orders over delivered orders across all daily rows."""
    return gold.agg((F.sum("late_count") / F.sum("orders_delivered")).alias("r"))


def weighted_vs_unweighted_late_rate(gold: DataFrame) -> DataFrame:
    """Per city: the order-weighted late rate, the mean of daily rates, and the gap."""
    return (gold.groupBy("city")
            .agg((F.sum("late_count") / F.sum("orders_delivered")).alias("weighted"),
                 F.avg("late_rate").alias("unweighted"))
            .withColumn("gap", F.col("unweighted") - F.col("weighted")))


def restaurant_sla_breaches(orders: DataFrame, target_mins: float = 45.0) -> DataFrame:
    """Per restaurant and week (Monday start) of order time: delivered orders with both
    times, those slower than ``target_mins``, and their share."""
    seconds = delivery_seconds()
    week = F.date_trunc("week", F.col("order_ts")).cast("date")
    return (orders.where(delivered() & F.col("restaurant_id").isNotNull() & seconds.isNotNull())
            .groupBy("restaurant_id", week.alias("week"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(seconds > F.lit(target_mins * 60.0)).alias("breaches"))
            .withColumn("breach_share", F.col("breaches") / F.col("deliveries")))


def late_rate_by_hour_and_city(orders: DataFrame) -> DataFrame:
    """Per city and hour of order time: delivered orders, flagged late ones and the rate."""
    return (orders.where(delivered() & F.col("order_ts").isNotNull())
            .groupBy("city", F.hour("order_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count_if(flagged_late()).alias("late_orders"))
            .withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders")))
