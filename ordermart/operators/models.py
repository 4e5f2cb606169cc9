"""Models over the feed: restaurant segments, lateness and duration predictions, and a
daily order forecast. Training and scoring run on Spark (MLlib k-means and DataFrame
aggregations); only a few centres and overall values come back to the driver."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.plans.sizing import broadcast_if_small
from ordermart.session import cut_lineage

SEGMENT_FEATURES = ["f1", "f2", "f3", "f4"]


def segment_features(lifetime: DataFrame) -> DataFrame:
    """Standardised volume, speed, lateness and basket size per restaurant."""
    raw = (lifetime.where(F.col("avg_delivery_mins").isNotNull() & F.col("gmv").isNotNull())
           .select("restaurant_id",
                   F.log1p(F.col("orders").cast("double")).alias("f1"),
                   F.col("avg_delivery_mins").alias("f2"),
                   (F.col("late_orders") / F.col("orders")).alias("f3"),
                   (F.col("gmv").cast("double") / F.col("orders")).alias("f4")))
    raw = cut_lineage(raw)
    stats = raw.agg(*[F.avg(f).alias(f"m{f}") for f in SEGMENT_FEATURES],
                    *[F.stddev_pop(f).alias(f"s{f}") for f in SEGMENT_FEATURES]).first()
    cols = []
    for f in SEGMENT_FEATURES:
        mean, std = stats[f"m{f}"] or 0.0, stats[f"s{f}"] or 0.0
        cols.append(((F.col(f) - F.lit(mean)) / F.lit(std)).alias(f) if std > 0
                    else F.lit(0.0).alias(f))
    return raw.select("restaurant_id", *cols)


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre (first on ties), as a literal-centre expression."""
    dists = [sum(((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(SEGMENT_FEATURES)),
                 F.lit(0.0)) for c in centres]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best


def kmeans_fixed_point(features: DataFrame, k: int = 5,
                       seed: int = 11) -> tuple[DataFrame, list[list[float]]]:
    """k-means segments that are a fixed point of Lloyd's algorithm.

    MLlib's k-means|| gives the start; Lloyd rounds then repeat until no row changes its
    segment, or no centre moves by more than rounding errors do (a row halfway between two
    centres could go back and forth). Centres are literals in the assignment expression,
    so a round is one aggregation over the features (no join).
    """
    features = cut_lineage(features)
    k = min(k, features.select(*SEGMENT_FEATURES).distinct().limit(k).count())
    if k == 0:
        return features.withColumn("segment", F.lit(0)), []
    assembled = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="v").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=100, tol=0.0).fit(assembled)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    before, settled = None, False
    while not settled:
        assigned = features.withColumn("segment", _nearest(centres))
        moved = F.lit(True) if before is None else F.col("segment") != _nearest(before)
        rows = (assigned.groupBy("segment")
                .agg(*[F.avg(f).alias(f) for f in SEGMENT_FEATURES], F.max(moved).alias("moved")).collect())
        means = {r["segment"]: [r[f] for f in SEGMENT_FEATURES] for r in rows}
        settled = len(means) == k and not any(r["moved"] for r in rows)
        for j in range(k):
            if j not in means:
                # An empty segment restarts at the point farthest from its own centre.
                means[j] = _farthest_point(assigned, centres)
        new = [means[j] for j in range(k)]
        settled = settled or all(math.isclose(a, b, rel_tol=0, abs_tol=1e-9)
                                 for c0, c1 in zip(centres, new) for a, b in zip(c0, c1))
        before, centres = centres, new
    segments = features.withColumn("segment", _nearest(centres))
    return segments, centres


def _farthest_point(assigned: DataFrame, centres: list[list[float]]) -> list[float]:
    own = F.lit(0.0)
    for j, c in enumerate(centres):
        d = sum(((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(SEGMENT_FEATURES)), F.lit(0.0))
        own = F.when(F.col("segment") == j, d).otherwise(own)
    row = assigned.withColumn("_d", own).orderBy(F.desc("_d")).select(*SEGMENT_FEATURES).first()
    return [row[f] for f in SEGMENT_FEATURES]


def with_centres(segments: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Attach each segment's centre as c1..c4."""
    cols = []
    for i in range(len(SEGMENT_FEATURES)):
        value = F.lit(None).cast("double")
        for j, c in enumerate(centres):
            value = F.when(F.col("segment") == j, F.lit(float(c[i]))).otherwise(value)
        cols.append(value.alias(f"c{i + 1}"))
    return segments.select("restaurant_id", F.col("segment").cast("int"), *cols)


# Prediction at order time ---------------------------------------------------------
#
# Both predictors are additive models of group statistics learned from the training
# rows: a value per (city, hour of day) shrunk toward the city's value, plus a shrunk
# offset per restaurant. Every statistic is a group-by (medians are Greenwald-Khanna
# estimates), so a city or restaurant holding a large share of the orders is combined
# on the map side and never collected into one task.

def _centre(col: Column, median: bool) -> Column:
    return F.percentile_approx(col, 0.5, 10000) if median else F.avg(col)


def fit_city_hour_restaurant(train: DataFrame, median: bool, hour_weight: float = 50.0,
                             restaurant_weight: float = 100.0) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Learn (per city, per city and hour, per restaurant offset, overall) from
    ``train`` rows with ``city``, ``hour``, ``restaurant_id`` and ``label``."""
    overall = train.agg(_centre(F.col("label"), median).alias("v")).first()["v"] or 0.0
    by_city = broadcast_if_small(cut_lineage(
        train.groupBy("city").agg(_centre(F.col("label"), median).alias("v_city"))))
    cells = train.groupBy("city", "hour").agg(_centre(F.col("label"), median).alias("v_cell"),
                                             F.count(F.lit(1)).alias("n_cell"))
    cells = cells.join(by_city.withColumnRenamed("city", "_c"), cells["city"].eqNullSafe(F.col("_c"))).select(
        "city", "hour",
        (F.col("v_city") + (F.col("v_cell") - F.col("v_city")) * F.col("n_cell")
         / (F.col("n_cell") + F.lit(hour_weight))).alias("v_hour"))
    cells = broadcast_if_small(cut_lineage(cells))
    residuals = (train.join(cells.withColumnRenamed("city", "_c"),
                            train["city"].eqNullSafe(F.col("_c")) & (train["hour"] == cells["hour"]))
                 .select("restaurant_id", (F.col("label") - F.col("v_hour")).alias("e")))
    shrink = F.count(F.lit(1)) / (F.count(F.lit(1)) + F.lit(restaurant_weight))
    if median:
        offset = _centre(F.col("e"), True) * shrink
    else:
        offset = F.sum("e") / (F.count(F.lit(1)) + F.lit(restaurant_weight))
    by_restaurant = (residuals.where(F.col("restaurant_id").isNotNull())
                     .groupBy("restaurant_id").agg(offset.alias("v_rest")))
    return by_city, cells, broadcast_if_small(cut_lineage(by_restaurant)), float(overall)


def predict_city_hour_restaurant(rows: DataFrame, fitted) -> DataFrame:
    """``rows`` with ``_pred`` from a fitted city/hour/restaurant model."""
    by_city, cells, by_restaurant, overall = fitted
    c = by_city.withColumnRenamed("city", "_c1")
    h = cells.withColumnRenamed("city", "_c2").withColumnRenamed("hour", "_h2")
    out = (rows.join(c, rows["city"].eqNullSafe(F.col("_c1")), "left")
           .join(h, rows["city"].eqNullSafe(F.col("_c2")) & (rows["hour"] == F.col("_h2")), "left")
           .join(by_restaurant, "restaurant_id", "left"))
    base = F.coalesce(F.col("v_hour"), F.col("v_city"), F.lit(overall))
    return out.withColumn("_pred", base + F.coalesce(F.col("v_rest"), F.lit(0.0)))


def _model_rows(rows: DataFrame) -> DataFrame:
    return rows.select("order_id", "restaurant_id", "city", F.hour("order_ts").alias("hour"), "label")


def late_probability(train: DataFrame, test: DataFrame) -> DataFrame:
    """P(late flag) per test order: late share by city and hour plus a restaurant offset."""
    fitted = fit_city_hour_restaurant(cut_lineage(_model_rows(train)), median=False)
    scored = predict_city_hour_restaurant(_model_rows(test), fitted)
    return scored.select("order_id", F.least(F.greatest("_pred", F.lit(0.0)), F.lit(1.0)).alias("p_late"))


def predicted_minutes(train: DataFrame, test: DataFrame) -> DataFrame:
    """Delivery minutes per test order: median by city and hour plus a restaurant offset."""
    fitted = fit_city_hour_restaurant(cut_lineage(_model_rows(train)), median=True,
                                      restaurant_weight=400.0)
    scored = predict_city_hour_restaurant(_model_rows(test), fitted)
    return scored.select("order_id", F.greatest("_pred", F.lit(0.0)).alias("predicted_minutes"))


# Forecast -------------------------------------------------------------------------

# Weights of the same weekday one, two and three weeks before the forecast week,
# chosen by back-testing the two weeks before the forecast week.
SEASONAL_WEIGHTS = (0.6, 0.25, 0.15)


def seasonal_forecast(series: DataFrame, last_train_day, horizon_days: int = 7) -> DataFrame:
    """Forecast ``delivered_orders`` per city for the days after ``last_train_day`` as a
    weighted mean of the same weekday in the last three training weeks, or the city's mean
    training day (0 without any) where those weeks lack the weekday."""
    train = series.where(F.col("day") <= F.lit(last_train_day))
    history = train.select("city", "day", "delivered_orders")
    parts = []
    for lag, weight in enumerate(SEASONAL_WEIGHTS, start=1):
        parts.append(history.select(
            "city", F.date_add("day", 7 * lag).alias("target"),
            (F.col("delivered_orders").cast("double") * F.lit(weight)).alias("part"),
            F.lit(weight).alias("weight")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    # The means come as rows of their own, so every city has a row for each day.
    first = F.date_add(F.lit(last_train_day), 1)
    last = F.date_add(F.lit(last_train_day), horizon_days)
    window = stacked.where((F.col("target") >= first) & (F.col("target") <= last))
    trained = F.when(F.col("day") <= F.lit(last_train_day), F.col("delivered_orders"))
    means = (series.groupBy("city").agg(F.coalesce(F.avg(trained), F.lit(0.0)).alias("mean"))
             .select("city", F.explode(F.sequence(first, last)).alias("target"), "mean"))
    return (window.unionByName(means, allowMissingColumns=True)
            .groupBy("city", F.col("target").alias("day"))
            .agg(F.coalesce(F.sum("part") / F.sum("weight"), F.max("mean")).alias("forecast_orders")))

