"""What changed from one period to the next: values of a drop against earlier drops, and late
rates of a city against the week before.

Both reduce the feed to counts in one pass. Each count then goes to every period that it is
compared in, so that no period is read twice and nothing is joined to itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import delivery_seconds, drop_date, flagged_late
from ordermart.plans.sizing import broadcast_if_small

#: Drops that the values of a drop are compared with.
BASELINE_DROPS = 7
CATEGORIES = ("city", "status", "payment_method", "late_delivery")


def drop_drift(orders: DataFrame, baseline_drops: int = BASELINE_DROPS) -> DataFrame:
    """How far each drop's values depart from those of the drops before it, from 0 to 1.

    For categories, ``drift`` is half the sum of the differences between shares of rows (NULL
    is a value). For order values and delivery minutes, it is the largest difference between
    the shares of values up to any one value, NULL if either side has none. The first
    drop has nothing to compare with and no rows; nor have labels that aren't dates.
    """
    dated = orders.withColumn("drop_date", drop_date()).where("drop_date IS NOT NULL")
    amount = "decimal(20,2)"
    columns = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                        F.lit(None).cast(amount).alias("amount")) for c in CATEGORIES]
    columns += [F.struct(F.lit(name).alias("column_name"), F.lit(None).cast("string").alias("value"),
                         number.cast(amount).alias("amount"))
                for name, number in (("order_value", F.col("order_value")), ("delivery_mins", delivery_seconds()))]
    counts = (dated.select("drop_date", F.inline(F.array(*columns)))
              .groupBy("drop_date", "column_name", "value", "amount").agg(F.count(F.lit(1)).alias("n")))

    # One row for each drop: the drops that it takes part in, itself first.
    by_date = Window.orderBy("drop_date")
    sizes = dated.groupBy("drop_date").agg(F.count(F.lit(1)).alias("drop_rows"))
    sizes = sizes.withColumn("baseline_rows", F.sum("drop_rows").over(by_date.rowsBetween(-baseline_drops, -1)))
    uses = sizes.select(F.col("drop_date").alias("_drop"), F.collect_list(
        F.struct("drop_date", "drop_rows", "baseline_rows")).over(by_date.rowsBetween(0, baseline_drops)).alias("uses"))
    dealt = (counts.join(broadcast_if_small(uses), F.col("drop_date") == F.col("_drop"))
             .select("column_name", "value", "amount", "n", F.posexplode("uses").alias("back", "used"))
             .where("used.baseline_rows IS NOT NULL"))
    key = ["drop_date", "column_name", "drop_rows", "baseline_rows"]
    both = (dealt.select("used.*", "column_name", "value", "amount",
                         F.when(F.col("back") == 0, F.col("n")).otherwise(0).alias("now"),
                         F.when(F.col("back") > 0, F.col("n")).otherwise(0).alias("before"))
            .groupBy(*key, "value", "amount").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))

    share = F.abs(F.col("now") / F.col("drop_rows") - F.col("before") / F.col("baseline_rows"))
    categories = (both.where(F.col("column_name").isin(*CATEGORIES))
                  .groupBy(*key).agg((F.sum(share) / 2).alias("drift")))
    # Running counts go over different values, of which there are few, not over rows.
    whole = Window.partitionBy(*key)
    so_far = whole.orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    known = {c: F.when(F.col("amount").isNotNull(), F.col(c)).otherwise(0) for c in ("now", "before")}
    reached = [F.try_divide(F.sum(known[c]).over(so_far), F.sum(known[c]).over(whole)) for c in known]
    numbers = (both.where(~F.col("column_name").isin(*CATEGORIES))
               .select(*key, F.abs(reached[0] - reached[1]).alias("gap")).groupBy(*key).agg(F.max("gap").alias("drift")))
    return (categories.unionByName(numbers)
            .select("drop_date", "column_name", "drop_rows", "baseline_rows", "drift"))


def late_rate_drivers(orders: DataFrame) -> DataFrame:
    """Why a city's late rate moved from one week to the next; ``orders`` has deliveries, each once.

    ``from_service`` is what restaurants' own late rates changed, ``from_mix`` what orders
    moving between restaurants changed; they add up to the difference of the two rates. A
    restaurant without orders in one of the weeks keeps its rate there. One row for each
    city and week (its Monday) with orders in that week and in the one before.
    """
    week = F.to_date(F.date_trunc("week", "order_ts"))
    counts = (orders.where("order_ts IS NOT NULL").groupBy("city", week.alias("week"), "restaurant_id")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(flagged_late()).alias("late")))
    none = F.lit(0).cast("long")
    pairs = (counts.select("city", "restaurant_id", F.inline(F.array(
        F.struct("week", "n", "late", none.alias("n0"), none.alias("late0")),
        F.struct(F.date_add("week", 7).alias("week"), none.alias("n"), none.alias("late"),
                 F.col("n").alias("n0"), F.col("late").alias("late0")))))
        .groupBy("city", "week", "restaurant_id").agg(*(F.sum(c).alias(c) for c in ("n", "late", "n0", "late0"))))
    rate, rate0 = F.try_divide("late", "n"), F.try_divide("late0", "n0")
    rates = pairs.withColumns({"r": F.coalesce(rate, rate0), "r0": F.coalesce(rate0, rate)})
    # Shares are counts over the city's total, which can be divided by after adding up.
    r, r0, n, n0 = (F.col(c) for c in ("r", "r0", "n", "n0"))
    sums = rates.groupBy("city", "week").agg(
        *(F.sum(c).alias(c) for c in ("n", "late", "n0", "late0")),
        F.sum(n * (r - r0)).alias("service"), F.sum(n0 * (r - r0)).alias("service0"),
        F.sum(n * (r + r0)).alias("mix"), F.sum(n0 * (r + r0)).alias("mix0")).where("n > 0 AND n0 > 0")
    return sums.select("city", "week", (F.col("late") / n).alias("late_rate"), (F.col("late0") / n0).alias("prev_late_rate"),
                       ((F.col("service") / n + F.col("service0") / n0) / 2).alias("from_service"),
                       ((F.col("mix") / n - F.col("mix0") / n0) / 2).alias("from_mix"))
