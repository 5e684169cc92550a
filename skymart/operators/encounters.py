"""Pairs of aircraft that came close to each other: a join on distance, height and time.

Rows meet in cells of a grid over time, height, latitude and longitude. One side
lies in its own cell; the other, later one is copied to every cell that its reach
touches, back in time only, so no pair is missed at an edge. Longitude cells get wider towards the poles and
close up at 180 degrees. A crowded cell is split over several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions.geo import EARTH_RADIUS_M, haversine_m
from skymart.functions.joins import broadcast_if_small
from skymart.functions.time import utc_date
from skymart.operators.facts import FACTS_CTE
from skymart.sources.tables import new_work_dir

# Cells are so many reaches wide: wider ones mean fewer copies but more pairs to compare.
REACHES_PER_CELL = 6
# Rows of one cell that a task compares with those around them.
CROWD = 2_000

CELL = ["slot", "level", "band", "cell"]


def _steps(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(F.floor(first), F.floor(last)))


class Grid:
    """Cells for a reach in metres, metres of height and seconds."""

    def __init__(self, distance: float, height: float, seconds: int):
        # A little more than the exact reach, so that rounding loses no pair.
        self.angle = distance / EARTH_RADIUS_M * (1 + 1e-9) + 1e-12
        self.height, self.seconds = height, seconds
        self.band = min(math.degrees(self.angle) * REACHES_PER_CELL, 180.0)
        self.level = height * REACHES_PER_CELL
        self.slot = (seconds + 1) * REACHES_PER_CELL

    def lon_reach(self, latitude: Column) -> Column:
        """Degrees of longitude within which everything near a point of this latitude lies."""
        phi = F.radians(F.abs(latitude))
        share = F.lit(math.sin(min(self.angle, math.pi / 2))) / F.cos(phi)
        return F.when(phi + self.angle >= math.pi / 2, 180.0).otherwise(F.degrees(F.asin(F.least(share, F.lit(1.0)))) + 1e-9)

    def cells_around(self, band: Column) -> Column:
        """Number of longitude cells in a band of latitude: one where it touches a pole."""
        polar = F.greatest(F.abs(band * self.band), F.abs((band + 1) * self.band))
        return F.greatest(F.floor(360 / (self.lon_reach(F.least(polar, F.lit(90.0))) * REACHES_PER_CELL)), F.lit(1))

    @staticmethod
    def cell(longitude: Column, around: Column) -> Column:
        """Longitude in cells from 180 degrees west, of so many around; whole circles may be added."""
        return (longitude + 180) / 360 * around

    def own_cell(self, rows: DataFrame) -> DataFrame:
        placed = rows.withColumns({
            "slot": F.floor(F.col("last_contact") / self.slot), "level": F.floor(F.col("geo_altitude") / self.level),
            "band": F.floor(F.col("latitude") / self.band)}).withColumn("around", self.cells_around(F.col("band")))
        return placed.withColumn("cell", F.pmod(F.floor(self.cell(F.col("longitude"), F.col("around"))), "around")).drop("around")

    def reached_cells(self, rows: DataFrame) -> DataFrame:
        """Each row once for every cell that holds anything within its reach and not later.

        The angles are worked out once a row or band, before there are copies for times and heights.
        """
        t, h, lat, lon = (F.col(c) for c in ("last_contact", "geo_altitude", "latitude", "longitude"))
        degrees, reach, around = math.degrees(self.angle), F.col("reach"), F.col("around")
        bands = (
            rows.withColumn("reach", self.lon_reach(lat))
            .withColumn("band", _steps((lat - degrees) / self.band, (lat + degrees) / self.band))
            .withColumn("around", self.cells_around(F.col("band")))
        )
        first, last = F.floor(self.cell(lon - reach, around)), F.floor(self.cell(lon + reach, around))
        # Once around at most, or a cell would come twice.
        cells = bands.withColumn("cell", F.explode(F.sequence(first, F.least(last, first + around - 1))))
        return (
            cells.withColumn("cell", F.pmod("cell", around)).drop("reach", "around")
            .withColumn("slot", _steps((t - self.seconds) / self.slot, t / self.slot))
            .withColumn("level", _steps((h - self.height) / self.level, (h + self.height) / self.level))
        )


def close_encounters(observations: DataFrame, max_distance: float = 9260.0, max_height: float = 304.8,
                     max_seconds: int = 10, crowd: int = CROWD) -> DataFrame:
    """Per pair of addresses and UTC date: when they first came close, and their smallest distance.

    Two airborne rows of different addresses meet if they are at most ``max_seconds``
    apart, and less than ``max_height`` and ``max_distance`` metres. The earlier row
    gives the time. The defaults are the usual separation: five nautical miles or 1,000
    feet. Rows without time or altitude do not count, and repeats change nothing.

    The rows are written once to the shared working folder, without repeats and with their cells. Cells with
    more than ``crowd`` rows are dealt out in parts, each of which meets the whole surroundings.
    """
    spark, grid, names = observations.sparkSession, Grid(max_distance, max_height, max_seconds), ["icao24", "last_contact", "longitude", "latitude", "geo_altitude"]
    folder = new_work_dir(spark, "encounters")
    airborne = observations.where("not on_ground and last_contact is not null and geo_altitude is not null").select(*names).distinct()
    grid.own_cell(airborne).write.parquet(folder)
    own = spark.read.parquet(folder)
    crowded = own.groupBy(*CELL).agg(F.ceil(F.count(F.lit(1)) / crowd).alias("parts")).where("parts > 1")
    crowded = broadcast_if_small(crowded)
    parts = F.coalesce("parts", F.lit(1))
    own = own.join(crowded, CELL, "left").withColumn("part", F.pmod(F.xxhash64(*names), parts)).drop("parts")
    near = grid.reached_cells(spark.read.parquet(folder).select(*names)).join(crowded, CELL, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")

    a, b = own.alias("a"), near.alias("b")
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*CELL, "part"]]
    close = (
        (F.col("b.last_contact") - F.col("a.last_contact")).between(0, max_seconds)
        & (F.abs(F.col("a.geo_altitude") - F.col("b.geo_altitude")) < max_height)
        & (F.abs(F.col("a.latitude") - F.col("b.latitude")) <= math.degrees(grid.angle))
        & (F.col("a.icao24") != F.col("b.icao24"))
        # Of two rows of one second, either could be the earlier.
        & ((F.col("a.last_contact") < F.col("b.last_contact")) | (F.col("a.icao24") < F.col("b.icao24")))
    )
    distance = haversine_m("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    meetings = a.join(b, [*same_cell, close]).select(
        F.least("a.icao24", "b.icao24").alias("icao24_a"), F.greatest("a.icao24", "b.icao24").alias("icao24_b"),
        F.col("a.last_contact").alias("time"), distance.alias("distance")).where(F.col("distance") < max_distance)
    return meetings.groupBy("icao24_a", "icao24_b", utc_date("time").alias("flight_date")).agg(
        F.min("time").alias("first_time"), F.min("distance").alias("min_distance_m"))


# Each pair is compared: for small tables only.
CLOSE_ENCOUNTERS_SQL = f"""WITH {FACTS_CTE},
f AS (SELECT DISTINCT icao24, last_contact, longitude, latitude, geo_altitude FROM facts
      WHERE NOT on_ground AND geo_altitude IS NOT NULL),
m AS (SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, least(a.last_contact, b.last_contact) AS t,
             2 * 6371000.0 * asin(least(1.0, sqrt(
               pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS d
      FROM f a JOIN f b ON b.last_contact BETWEEN a.last_contact - 10 AND a.last_contact + 10
       AND a.icao24 < b.icao24 AND abs(a.geo_altitude - b.geo_altitude) < 304.8)
SELECT icao24_a, icao24_b, CAST(make_timestamp(t * 1000000) AS DATE) AS flight_date,
       min(t) AS first_time, min(d) AS min_distance_m
FROM m WHERE d < 9260 GROUP BY ALL"""
