"""Estimate what recent order days will show once late rows have arrived.

Order days that are old enough to be complete tell how much was still missing when they
were as young as the day in question. The feed is read once, as changes to known
figures; all that follows works on one row per day, city and day of arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.movements import day_restatements

#: Days after an order day on which it is reported, and ages of the days that estimates learn from.
REPORTED, COMPLETE = 7, (11, 21)


def _known(changes: DataFrame, keys: list[str], oldest: int) -> DataFrame:
    """Orders and order value known of each order day at each age from 1 to ``oldest`` days."""
    age = F.greatest(F.datediff("received_on", "dt"), F.lit(1))
    return (changes.where(age <= oldest)
            .select(*keys, "orders_change", "gmv_change", F.explode(F.sequence(age, F.lit(oldest))).alias("age"))
            .groupBy(*keys, "age").agg(F.sum("orders_change").alias("orders"),
                                       F.sum("gmv_change").cast("decimal(38,2)").alias("gmv")))


def order_day_nowcast(orders: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Known and expected deliveries and order value of the last seven order days, per city, as
    of each evening from ``first_day`` to ``last_day``.

    Expected figures are the known ones times the growth that order days 11 to 21 days old
    had since the same age, over all cities; without such days they equal the known ones.
    Only rows received by that evening count. Days without known deliveries have no row.
    """
    changes = day_restatements(orders).where("dt IS NOT NULL")
    youngest, oldest = COMPLETE

    ages = F.map_from_entries(F.collect_list(F.struct("age", F.struct("orders", "gmv").alias("known"))))
    days = _known(changes, ["dt"], oldest).groupBy("dt").agg(ages.alias("at"))
    pairs = (days.select("dt", "at", F.explode(F.sequence(F.lit(youngest), F.lit(oldest))).alias("now"))
             .select("dt", "at", "now", F.explode(F.sequence(F.lit(1), F.lit(REPORTED))).alias("age")))

    def growth(figure: str) -> Column:
        now, then = (F.sum(F.coalesce(F.col("at")[F.col(a)][figure], F.lit(0)).cast("double")) for a in ("now", "age"))
        return F.when((now > 0) & (then > 0), now / then)

    grown = (pairs.groupBy(F.date_add("dt", F.col("now")).alias("report_day"), "age")
             .agg(growth("orders").alias("more_orders"), growth("gmv").alias("more_gmv")))
    known = (_known(changes, ["city", "dt"], REPORTED).where("orders > 0")
             .withColumn("report_day", F.date_add("dt", F.col("age")))
             .where(F.col("report_day").between(F.lit(first_day), F.lit(last_day))))
    one = F.lit(1.0)
    return known.join(grown, ["report_day", "age"], "left").select(
        "report_day", "city", "dt", F.col("orders").alias("known_orders"), F.col("gmv").alias("known_gmv"),
        (F.col("orders") * F.coalesce("more_orders", one)).alias("expected_orders"),
        F.greatest(F.col("gmv").cast("double") * F.coalesce("more_gmv", one), F.lit(0.0)).alias("expected_gmv"))
