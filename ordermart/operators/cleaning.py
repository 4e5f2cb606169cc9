"""Clean enriched orders: each order once, one restaurant row each, one spelling for each text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns in which texts that differ only in case are one text.
SPELLED = ("city", "cuisine")


def one_row_per_restaurant(restaurants: DataFrame) -> DataFrame:
    """The row with the smallest name, then the smallest cuisine (NULL last), of each restaurant."""
    first = F.min(F.struct(F.col("name").isNull().alias("no_name"), "name",
                           F.col("cuisine").isNull().alias("no_cuisine"), "cuisine")).alias("r")
    return restaurants.groupBy("restaurant_id").agg(first).select("restaurant_id", "r.name", "r.cuisine")


def usual_spellings(orders: DataFrame) -> DataFrame:
    """The most frequent spelling of each city and cuisine: (column_name, folded, spelling).

    ``folded`` is the text in lower case. Outer spaces don't count; ties go to the smallest
    spelling. Only texts with several spellings are listed.
    """
    texts = orders.select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.trim(c).alias("spelling")) for c in SPELLED))))
    counted = texts.dropna().groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("n"))
    return (counted.groupBy("column_name", F.lower("spelling").alias("folded"))
            .agg(F.min(F.struct((-F.col("n")).alias("fewer"), "spelling")).alias("best"), F.count(F.lit(1)).alias("spellings"))
            .where("spellings > 1").select("column_name", "folded", "best.spelling"))


def clean_texts(orders: DataFrame, spellings: DataFrame) -> DataFrame:
    """``orders`` without outer spaces, with upper-case codes and the given spellings; all rows stay."""
    out = orders.withColumns({
        "restaurant_name": F.trim("restaurant_name"), "status": F.upper(F.trim("status")),
        "payment_method": F.upper(F.trim("payment_method")), **{c: F.trim(c) for c in SPELLED}})
    for c in SPELLED:
        usual = spellings.where(F.col("column_name") == c).select(
            F.col("folded").alias("_folded"), F.col("spelling").alias("_spelling"))
        out = (out.join(usual, F.lower(c) == F.col("_folded"), "left")
               .withColumn(c, F.coalesce("_spelling", c)).drop("_folded", "_spelling"))
    return out.select(orders.columns)
