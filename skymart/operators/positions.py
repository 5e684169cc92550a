"""Positions between reports, and tracks with fewer points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.geo import EARTH_RADIUS_M
from skymart.functions.time import bucket_floor
from skymart.operators.facts import FACTS_CTE
from skymart.operators.sequences import with_previous

POINT = ["longitude", "latitude", "geo_altitude"]
TRACK_SCHEMA = "icao24 string, last_contact long, longitude double, latitude double, geo_altitude double"


def one_per_second(observations: DataFrame) -> DataFrame:
    """An aircraft's position at each second heard: the one loaded last, ties by the greatest values."""
    known = observations.where("last_contact is not null")
    best = known.groupBy("icao24", "last_contact").agg(F.max(F.struct("ingestion_time", *POINT)).alias("best"))
    return best.select("icao24", "last_contact", *[f"best.{c}" for c in POINT])


def minute_positions(observations: DataFrame, gap: int = 1800, step: int = 60) -> DataFrame:
    """Every aircraft's position at each full minute, between reports at most ``gap`` seconds apart.

    At a report's own second its values are taken; between two reports all values change evenly.
    The altitude is null where either report lacks it.
    """
    placed = with_previous(one_per_second(observations), "icao24", [F.col("last_contact")], ["last_contact", *POINT])
    now, before = F.col("last_contact"), F.col("_prev.last_contact")
    own = F.when(now % step == 0, now)
    first, last = bucket_floor(before, step) + step, bucket_floor(now - 1, step)
    between = F.when((now - before <= gap) & (first <= last), F.sequence(first, last, F.lit(step).cast("long")))
    minutes = F.array_compact(F.concat(F.coalesce(between, F.array().cast("array<bigint>")), F.array(own)))
    timed = placed.select("icao24", "last_contact", *POINT, "_prev", F.explode(minutes).alias("minute_time"))
    share = (F.col("minute_time") - before) / (now - before)
    values = [
        F.when(F.col("minute_time") == now, F.col(c)).otherwise(F.col(f"_prev.{c}") + (F.col(c) - F.col(f"_prev.{c}")) * share).alias(c)
        for c in POINT]
    return timed.select("icao24", "minute_time", *values)


def strays(times: np.ndarray, lon: np.ndarray, lat: np.ndarray, first: int, last: int) -> float:
    """Metres by which the farthest point between two others misses steady movement from one to the other."""
    inner = slice(first + 1, last)
    share = (times[inner] - times[first]) / (times[last] - times[first])
    p, q = np.radians(lat[inner]), np.radians(lat[first] + (lat[last] - lat[first]) * share)
    turn = np.radians(lon[first] + (lon[last] - lon[first]) * share - lon[inner])
    h = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(turn / 2) ** 2
    return float(2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(h))).max(initial=0.0))


def kept_points(times: np.ndarray, lon: np.ndarray, lat: np.ndarray, max_error: float) -> list[int]:
    """Points of a track such that steady movement between them misses no other by more than ``max_error``."""
    kept, ahead = [0], 2
    while ahead < len(times):
        if strays(times, lon, lat, kept[-1], ahead) > max_error:
            kept.append(ahead - 1)
        ahead += 1
    return kept if len(times) == 1 else [*kept, len(times) - 1]


def simplified_tracks(observations: DataFrame, max_error: float = 1000.0, gap: int = 1800) -> DataFrame:
    """The points of each aircraft's track that a map needs.

    A track is cut at full hours and where contact pauses for more than ``gap`` seconds. From each
    kept point the next is the farthest up to which every dropped one lies within
    ``max_error`` metres of steady movement. A piece has at most one point per second of an
    hour, so a busy address is spread over many small pieces.
    """

    def simplify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            starts = _piece_starts(rows, gap)
            yield _thinned(rows, starts, max_error)
            rest = rows.iloc[starts[-1] :]  # its piece may go on in the next batch
        if rest is not None and len(rest):
            yield _thinned(rest.reset_index(drop=True), np.array([0, len(rest)]), max_error)

    # Hours decide the task, so that a busy address has many.
    hour = bucket_floor("last_contact", 3600)
    ordered = one_per_second(observations).withColumn("hour", hour).repartition("icao24", "hour").sortWithinPartitions("icao24", "last_contact")
    return ordered.drop("hour").mapInPandas(simplify, TRACK_SCHEMA)


def _piece_starts(rows: pd.DataFrame, gap: int) -> np.ndarray:
    times, address = rows["last_contact"].to_numpy(), rows["icao24"].to_numpy()
    new = (address[1:] != address[:-1]) | (times[1:] // 3600 != times[:-1] // 3600) | (times[1:] - times[:-1] > gap)
    return np.concatenate([[0], np.flatnonzero(new) + 1])


def _thinned(rows: pd.DataFrame, borders: np.ndarray, max_error: float) -> pd.DataFrame:
    """Kept rows of the pieces between the borders."""
    times, lon, lat = (rows[c].to_numpy() for c in ("last_contact", "longitude", "latitude"))
    kept = [a + k for a, b in zip(borders, borders[1:]) for k in kept_points(times[a:b], lon[a:b], lat[a:b], max_error)]
    return rows.iloc[kept]


_ONE_PER_SECOND_CTE = f"""{FACTS_CTE},
c AS (SELECT icao24, last_contact, longitude, latitude, geo_altitude FROM facts
      QUALIFY row_number() OVER (PARTITION BY icao24, last_contact
                                 ORDER BY ingestion_time DESC, longitude DESC, latitude DESC, geo_altitude DESC NULLS LAST) = 1)"""

MINUTE_POSITIONS_SQL = f"""WITH {_ONE_PER_SECOND_CTE},
p AS (SELECT *, lag(last_contact) OVER w AS t0, lag(longitude) OVER w AS x0, lag(latitude) OVER w AS y0, lag(geo_altitude) OVER w AS z0
      FROM c WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact)),
m AS (SELECT *, unnest(range((t0 // 60 + 1) * 60, last_contact, 60)) AS minute_time FROM p WHERE last_contact - t0 <= 1800)
SELECT icao24, last_contact AS minute_time, longitude, latitude, geo_altitude FROM c WHERE last_contact % 60 = 0
UNION ALL
SELECT icao24, minute_time, x0 + (longitude - x0) * (minute_time - t0) / (last_contact - t0),
       y0 + (latitude - y0) * (minute_time - t0) / (last_contact - t0),
       z0 + (geo_altitude - z0) * (minute_time - t0) / (last_contact - t0) FROM m"""
