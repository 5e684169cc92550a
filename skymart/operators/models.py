"""Learned summaries: traffic hotspots, surface-flag imputation and an hourly traffic forecast.

* Hotspots are k-means clusters of airborne positions. Spark ML's k-means
  (k-means|| seeding) over the means of small cells gives the first centres;
  exact Lloyd steps then run until the centres are the means of their own
  points under a fixed tie rule, i.e. a fixed point. Repeated positions are
  first collapsed into weighted points. Small moves of the centres change the
  cluster only of points near a border. So each pass over all points sums up the
  others by cluster, and many steps follow with the bounded number of border points.
* The surface flag is learned by a Spark ML decision tree from speed,
  altitudes and vertical rate, each with a "missing" indicator, because a
  missing altitude or climb rate is itself a strong sign of a surface report.
* The forecast for the day after the history is, per hour of day, the mean
  count of that hour over the last days of history.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Degrees of the cells whose means give the first centres of hotspots.
SEED_CELL = 0.05
# Positions near borders between hotspots that are held at once: a few megabytes.
BORDER_POINTS = 100_000

MODEL_FEATURES = ["velocity", "geo_altitude", "baro_altitude", "vertical_rate"]


def nearest_centre(x: Column, y: Column, centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre (squared Euclidean distance); ties go to the smaller index."""
    candidates = [
        F.struct(
            ((x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy))).alias("d"),
            F.lit(i).alias("id"),
        )
        for i, (cx, cy) in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates)).getField("id")


def by_border(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """``points`` with ``cid``, the nearest centre, and ``step``: how far from the border to the next one.

    A point of step s keeps its centre while none moves by more than ``border_reach(s)``.
    """
    x, y = F.col("x"), F.col("y")
    away = [F.sqrt((x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy))) for cx, cy in centres.tolist()]
    nearest = F.sort_array(F.array(*away, F.lit(1000.0)))  # a single centre has no border
    room = F.greatest((nearest[1] - nearest[0]) / 2, F.lit(1e-9))
    return points.withColumns({"cid": nearest_centre(x, y, centres.tolist()), "step": F.floor(F.log2(room) * 4)})


def border_reach(step: int) -> float:
    return 2.0 ** (step / 4) * (1 - 1e-9)


def moved_centres(centres: np.ndarray, inner: np.ndarray, border: np.ndarray, reach: float, tolerance: float) -> np.ndarray:
    """Lloyd steps from ``centres`` until they rest, or one is more than ``reach`` from its start.

    ``inner`` holds the sums (x, y, weight) by cluster of all points that keep their cluster
    meanwhile, ``border`` the other points (x, y, weight). At least one step is taken.
    """
    x, y, w = border.T
    now = centres
    while True:
        own = ((x[:, None] - now[:, 0]) ** 2 + (y[:, None] - now[:, 1]) ** 2).argmin(axis=1)
        sums = inner + np.stack([np.bincount(own, v, len(now)) for v in (x * w, y * w, w)], axis=1)
        if not sums[:, 2].all():
            return now
        before, now = now, sums[:, :2] / sums[:, 2:]
        if np.abs(now - before).max() <= tolerance or np.hypot(*(now - centres).T).max() > reach:
            return now


def hotspot_clusters(facts: DataFrame, k: int = 8, seed: int = 7, tolerance: float = 1e-7) -> DataFrame:
    """k clusters of airborne (longitude, latitude) points at a Lloyd fixed point.

    Returns ``cluster_id``, ``center_lon``, ``center_lat`` and ``points``. Every
    cluster holds at least one point; an emptied cluster is re-seeded with the
    point farthest from its centre. Without airborne points there are no clusters.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = facts.sparkSession
    # Repeated positions (an unchanged state in several snapshots) become one weighted point.
    points = (
        facts.where(F.col("on_ground") == F.lit(False))
        .groupBy(F.col("longitude").alias("x"), F.col("latitude").alias("y"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .persist()
    )
    means = [(F.sum(F.col(c) * F.col("w")) / F.sum("w")).alias(c) for c in ("x", "y")]
    cells = points.groupBy(F.floor(F.col("x") / SEED_CELL).alias("i"), F.floor(F.col("y") / SEED_CELL).alias("j")).agg(*means, F.sum("w").alias("w")).persist()
    try:
        if points.isEmpty():
            return spark.createDataFrame([], "cluster_id int, center_lon double, center_lat double, points bigint")
        # The means of small cells lead close to the fixed point; the passes below use every point.
        few = cells.count() < 100 * k
        vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points if few else cells)
        model = KMeans(k=k, seed=seed, maxIter=1000, weightCol="w").fit(vectors)
        centres = np.array([(float(c[0]), float(c[1])) for c in model.clusterCenters()])
        while True:
            assigned = by_border(points, centres)
            sums = [F.sum(F.col("x") * F.col("w")), F.sum(F.col("y") * F.col("w")), F.sum("w"), F.count(F.lit(1))]
            found = np.array(assigned.groupBy("cid", "step").agg(*sums).collect(), dtype=float)
            cid, step, total = found[:, 0].astype(int), found[:, 1], np.zeros((len(centres), 3))
            np.add.at(total, cid, found[:, 2:5])
            empty = np.flatnonzero(total[:, 2] == 0)
            if len(empty):
                for i in empty:
                    far = assigned.select(
                        "x", "y",
                        F.sqrt(F.pow(F.col("x") - F.lit(float(centres[i][0])), 2) + F.pow(F.col("y") - F.lit(float(centres[i][1])), 2)).alias("_d"),
                    ).orderBy(F.desc("_d"), "x", "y").first()
                    centres[i] = (float(far.x), float(far.y))
                continue
            if np.abs(total[:, :2] / total[:, 2:] - centres).max() <= tolerance:
                rows = [(i, float(x), float(y), int(n)) for i, ((x, y), n) in enumerate(zip(centres, total[:, 2], strict=True))]
                return spark.createDataFrame(rows, "cluster_id int, center_lon double, center_lat double, points bigint")
            # The widest border that is short enough: all steps below ``edge``.
            edge = next((s for s in sorted(set(step), reverse=True) if found[step < s, 5].sum() <= BORDER_POINTS))
            inner = np.zeros_like(total)
            np.add.at(inner, cid[step >= edge], found[step >= edge, 2:5])
            border = assigned.where(F.col("step") < int(edge)).select("x", "y", "w").collect()
            centres = moved_centres(centres, inner, np.array(border, dtype=float).reshape(-1, 3), border_reach(int(edge)), tolerance / 10)
    finally:
        cells.unpersist()
        points.unpersist()


def _model_frame(facts: DataFrame) -> DataFrame:
    cols = {}
    for c in MODEL_FEATURES:
        cols[f"{c}_value"] = F.coalesce(F.col(c), F.lit(0.0))
        cols[f"{c}_missing"] = F.col(c).isNull().cast("double")
    return facts.withColumns(cols)


def _features(facts: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    inputs = [f"{c}_{s}" for c in MODEL_FEATURES for s in ("value", "missing")]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(_model_frame(facts))


def train_surface_model(facts: DataFrame, max_depth: int = 8, seed: int = 7):
    """A decision tree predicting the surface flag, fitted on facts whose flag is known."""
    from pyspark.ml.classification import DecisionTreeClassifier

    train = _features(facts.where(F.col("on_ground").isNotNull())).withColumn(
        "label", F.col("on_ground").cast("double")
    )
    return DecisionTreeClassifier(maxDepth=max_depth, seed=seed).fit(train)


def impute_on_ground(facts: DataFrame, model) -> DataFrame:
    """Every fact with the model's ``predicted`` flag and ``filled`` (the known flag, else predicted)."""
    scored = model.transform(_features(facts))
    predicted = F.col("prediction") > F.lit(0.5)
    return scored.select(
        "icao24", "last_contact", "source_file", "on_ground",
        predicted.alias("predicted"),
        F.coalesce(F.col("on_ground"), predicted).alias("filled"),
    )


def on_ground_imputation(facts: DataFrame, max_depth: int = 8, seed: int = 7) -> DataFrame:
    """Learn the surface flag from the facts that carry it and fill it in where it is missing.

    Features are the four numeric fields and their missing indicators.
    """
    return impute_on_ground(facts, train_surface_model(facts, max_depth, seed))


def hourly_traffic_forecast(facts: DataFrame, window_days: int = 7) -> DataFrame:
    """Forecast facts per UTC hour for the day after the last event date.

    For each hour of day the forecast is the mean count of that hour over the
    last ``window_days`` dates up to the last date, an hour without facts on a
    date counting as zero, but hours after the last fact not counting at all; ``low`` and ``high`` are the smallest and largest
    of those counts. The last date is one scalar read; the rest is a filter,
    a join with a 24 x ``window_days`` calendar grid and a grouping.
    """
    spark = facts.sparkSession
    counts = facts.groupBy("flight_date", "hour").agg(F.count(F.lit(1)).alias("n"))
    last, last_hour = counts.agg(F.max(F.struct("flight_date", "hour")).alias("m")).select("m.flight_date", "m.hour").first() or (None, None)
    schema = ("forecast_date date, hour int, forecast_observations double, low bigint, high bigint, "
              "history_days int")
    if last is None:
        return spark.createDataFrame([], schema)
    first = F.date_sub(F.lit(last), window_days - 1)
    recent = counts.where(F.col("flight_date") >= first)
    grid = spark.range(1).select(
        F.explode(F.sequence(first, F.lit(last))).alias("flight_date"),
    ).select("flight_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    grid = grid.where((F.col("flight_date") < F.lit(last)) | (F.col("hour") <= F.lit(last_hour)))
    dense = grid.join(recent, ["flight_date", "hour"], "left").fillna(0, ["n"])
    return dense.groupBy("hour").agg(
        F.avg("n").alias("forecast_observations"),
        F.min("n").cast("bigint").alias("low"),
        F.max("n").cast("bigint").alias("high"),
        F.count(F.lit(1)).cast("int").alias("history_days"),
    ).select(
        F.date_add(F.lit(last), 1).alias("forecast_date"), "hour", "forecast_observations", "low", "high",
        "history_days",
    )
