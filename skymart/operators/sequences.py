"""Per-aircraft time-ordered analyses: flight legs, takeoffs and landings, implausible jumps, tracks.

These need each fact's predecessor in its aircraft's time order. A window
partitioned by aircraft alone would put a shared address (``000000`` may
hold a third of all rows) into one task. Instead the window is partitioned
by aircraft *and* a time bucket of ``last_contact``, which spreads any
address over as many tasks as it has busy buckets. The first fact of a
bucket takes its predecessor from the last fact of the aircraft's previous
non-empty bucket, found from the same window (one row per aircraft and
bucket) and a small window over those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.geo import cell_floor, haversine_m
from skymart.functions.time import SECONDS_PER_DAY, bucket_floor
from skymart.operators.facts import FACTS_CTE

DEFAULT_BUCKET_SECONDS = 3600


def with_previous(df: DataFrame, key: str, order: list[Column], carry: list[str],
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``_prev``, a struct of the ``carry`` columns of each row's predecessor.

    Rows are ordered within ``key`` by ``order`` (ascending, ``last_contact``
    first); rows tied on every order key must agree on ``carry``. The first row of a
    key has a null ``_prev``. One shuffle, by (key, bucket), serves both the
    in-bucket ``lag`` and the bucket's last row (where ``lead`` is null); only
    the one-row-per-bucket tails are shuffled again, by key.
    """
    # Without this filter the join below adds it to one side only, and the input is read twice.
    bucketed = df.where(F.col(key).isNotNull()).withColumn("_bucket", bucket_floor("last_contact", bucket_seconds))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    carried = F.struct(*[F.col(c) for c in carry])
    with_lag = bucketed.withColumns(
        {"_prev": F.lag(carried).over(inside), "_last": F.lead(F.lit(1)).over(inside).isNull()}
    )
    tails = with_lag.where("_last").select(key, "_bucket", carried.alias("_carry"))
    prev_tails = tails.select(
        key, "_bucket",
        F.lag("_carry").over(Window.partitionBy(key).orderBy("_bucket")).alias("_prev_tail"),
    )
    joined = with_lag.join(prev_tails, [key, "_bucket"], "left")
    return joined.withColumn("_prev", F.coalesce("_prev", "_prev_tail")).drop("_prev_tail", "_last")


def flight_legs(facts: DataFrame, gap: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Split each address's facts into legs wherever contact pauses for more than ``gap`` seconds.

    A leg is named by its first ``last_contact``. Legs are first cut inside each
    bucket. That leaves a few pieces per address and bucket, and pieces on
    either side of a bucket's edge are then joined where no pause lies between.
    """
    # Leg boundaries depend only on distinct seconds: collapse each (address, second) first,
    # keeping its fact count and top altitude, so repeats never reach the window shuffle.
    seconds = facts.groupBy("icao24", F.col("last_contact").alias("start")).agg(
        F.max("last_contact").alias("end"), F.count(F.lit(1)).alias("n"), F.max("geo_altitude").alias("altitude")
    )

    def joined(pieces: DataFrame, *within: str) -> DataFrame:
        """Join pieces that follow each other within ``gap`` seconds."""
        ordered = Window.partitionBy(*within).orderBy("start")
        before = F.lag("end").over(ordered)
        first = pieces.withColumn("_first", F.when(before.isNull() | (F.col("start") - before > gap), F.col("start")))
        return first.withColumn("leg", F.max("_first").over(ordered)).groupBy(*within, F.col("leg").alias("start")).agg(
            F.max("end").alias("end"), F.sum("n").alias("n"), F.max("altitude").alias("altitude")
        )

    pieces = joined(seconds.withColumn("_bucket", bucket_floor("start", bucket_seconds)), "icao24", "_bucket")
    return joined(pieces, "icao24").select(
        "icao24", F.col("start").alias("leg_start"), F.col("end").alias("leg_end"),
        F.col("n").alias("observations"), F.col("altitude").alias("max_altitude"),
    )


def takeoff_landing_events(facts: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """A takeoff (surface flag true -> false) or landing (false -> true) at each change.

    Facts with a known flag are ordered by last_contact, ingestion_time, the
    flag (false first), longitude and latitude.
    """
    names = ["last_contact", "ingestion_time", "on_ground", "longitude", "latitude"]
    # Rows equal on every ordering field are adjacent and agree on the flag, so only one can
    # start a change: dropping the repeats first (a partial aggregate) changes no result.
    known = facts.where(F.col("on_ground").isNotNull()).select("icao24", *names).distinct()
    prev = with_previous(known, "icao24", [F.col(c).asc() for c in names], ["on_ground"], bucket_seconds)
    changed = prev.where(F.col("_prev").isNotNull() & (F.col("_prev.on_ground") != F.col("on_ground")))
    return changed.select(
        "icao24",
        F.col("last_contact").alias("event_time"),
        F.when(F.col("on_ground"), F.lit("landing")).otherwise(F.lit("takeoff")).alias("event"),
        "longitude", "latitude",
    )


def implausible_jumps(facts: DataFrame, max_speed: float = 350.0,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Adjacent positions of one address implying a ground speed above ``max_speed`` m/s."""
    names = ["last_contact", "ingestion_time", "longitude", "latitude"]
    # Repeats on every ordering field form pairs with equal times, which are skipped.
    base = facts.select("icao24", *names).distinct()
    prev = with_previous(base, "icao24", [F.col(c).asc() for c in names],
                         ["last_contact", "longitude", "latitude"], bucket_seconds)
    pairs = prev.where(F.col("_prev").isNotNull() & (F.col("_prev.last_contact") != F.col("last_contact")))
    measured = pairs.select(
        "icao24",
        F.col("_prev.last_contact").alias("from_time"),
        F.col("last_contact").alias("to_time"),
        haversine_m("_prev.latitude", "_prev.longitude", "latitude", "longitude").alias("distance_m"),
    ).withColumn("implied_speed", F.col("distance_m") / (F.col("to_time") - F.col("from_time")))
    return measured.where(F.col("implied_speed") > max_speed)


def callsign_changes(facts: DataFrame, gap: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Call-sign changes between consecutive facts of one address within one leg.

    Facts with a non-blank call sign are ordered by last_contact,
    ingestion_time and call sign; a pair less than or equal to ``gap`` seconds
    apart (so inside one leg) whose call signs differ gives one row. Frequent
    changes reveal shared or mis-configured transponder addresses.
    """
    names = ["last_contact", "ingestion_time", "callsign"]
    signed = (
        facts.where(F.col("callsign").isNotNull() & (F.col("callsign") != "")).select("icao24", *names).distinct()
    )
    prev = with_previous(signed, "icao24", [F.col(c).asc() for c in names],
                         ["last_contact", "callsign"], bucket_seconds)
    changed = prev.where(
        F.col("_prev").isNotNull()
        & (F.col("_prev.callsign") != F.col("callsign"))
        & (F.col("last_contact") - F.col("_prev.last_contact") <= gap)
    )
    return changed.select(
        "icao24",
        F.col("_prev.callsign").alias("from_callsign"),
        F.col("callsign").alias("to_callsign"),
        F.col("_prev.last_contact").alias("from_time"),
        F.col("last_contact").alias("to_time"),
    )


def route_matrix(facts: DataFrame, cell_degrees: float = 1.0, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Trips between the grid cells where aircraft were last and next seen on the ground.

    A trip is an unbroken run of airborne facts with a fact on the ground on either side.
    Facts are ordered as for takeoffs. The run's length does not matter: only the
    changes of the flag are looked at, each landing with the takeoff before it.
    """
    order = ["last_contact", "ingestion_time", "on_ground", "longitude", "latitude"]
    known = facts.where(F.col("on_ground").isNotNull()).select("icao24", *order).distinct()
    before = with_previous(known, "icao24", [F.col(c).asc() for c in order], ["on_ground", "longitude", "latitude"], bucket_seconds)
    changes = before.where(F.col("_prev.on_ground") != F.col("on_ground")).withColumns(
        {"from_lon": F.col("_prev.longitude"), "from_lat": F.col("_prev.latitude")}).drop("_prev", "_bucket")
    # The change before a landing is the takeoff that it ends.
    paired = with_previous(changes, "icao24", [F.col(c).asc() for c in order], ["from_lon", "from_lat"], bucket_seconds * 24)
    trips = paired.where(F.col("on_ground") & F.col("_prev").isNotNull()).select(
        "icao24", cell_floor("_prev.from_lon", cell_degrees).alias("from_lon"), cell_floor("_prev.from_lat", cell_degrees).alias("from_lat"),
        cell_floor("longitude", cell_degrees).alias("to_lon"), cell_floor("latitude", cell_degrees).alias("to_lat"))
    route = ["from_lon", "from_lat", "to_lon", "to_lat"]
    return trips.groupBy(*route, "icao24").agg(F.count(F.lit(1)).alias("n")).groupBy(*route).agg(
        F.sum("n").alias("trips"), F.count(F.lit(1)).alias("aircraft"))


def feed_gaps(facts: DataFrame, gap: int = 900, bucket_seconds: int = 30 * SECONDS_PER_DAY) -> DataFrame:
    """Periods of more than ``gap`` seconds in which no aircraft at all was heard.

    No gap fits into a slot of ``gap`` seconds, so each task first reduces its facts to the
    first and last second of every slot. Slots are then compared with the one before them.
    """
    slots = facts.groupBy(bucket_floor("last_contact", gap).alias("slot")).agg(
        F.min("last_contact").alias("first"), F.max("last_contact").alias("last"))
    timeline = slots.select(F.lit("").alias("feed"), F.col("first").alias("last_contact"), "last")
    before = with_previous(timeline, "feed", [F.col("last_contact")], ["last"], bucket_seconds)
    start, end = F.col("_prev.last"), F.col("last_contact")
    return before.where(end - start > gap).select(start.alias("gap_start"), end.alias("gap_end"), (end - start).alias("seconds"))


def aircraft_tracks(facts: DataFrame) -> DataFrame:
    """Each address's time-ordered positions per UTC date, repeats included.

    Ordering is last_contact, ingestion_time, longitude, latitude and
    geo_altitude ascending with nulls last. Points are first gathered and
    sorted per (address, date, hour), which spreads a busy address's day over
    up to 24 groups; the day's track is then those sorted hourly lists
    concatenated in hour order (hours follow last_contact, the first sort key).
    """
    point = F.struct(
        F.col("last_contact"), F.col("ingestion_time"), F.col("longitude"), F.col("latitude"),
        F.col("geo_altitude").isNull().alias("_alt_missing"), F.col("geo_altitude"),
    )
    hourly = facts.groupBy("icao24", "flight_date", "hour").agg(F.sort_array(F.collect_list(point)).alias("_pts"))
    daily = hourly.groupBy("icao24", "flight_date").agg(
        F.sort_array(F.collect_list(F.struct("hour", "_pts"))).alias("_hours")
    )
    pts = F.flatten(F.transform("_hours", lambda h: h["_pts"]))
    points = F.transform(
        pts,
        lambda p: F.struct(
            p["last_contact"].alias("last_contact"), p["longitude"].alias("longitude"),
            p["latitude"].alias("latitude"), p["geo_altitude"].alias("geo_altitude"),
        ),
    )
    return daily.select("icao24", "flight_date", F.size(points).cast("bigint").alias("n_points"),
                        points.alias("points"))


FLIGHT_LEGS_SQL = f"""WITH {FACTS_CTE},
p AS (SELECT icao24, last_contact, geo_altitude,
             lag(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) AS prev FROM facts),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR last_contact - prev > 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY icao24 ORDER BY last_contact ROWS UNBOUNDED PRECEDING) AS leg FROM p)
SELECT icao24, min(last_contact) AS leg_start, max(last_contact) AS leg_end, count(*) AS observations,
       max(geo_altitude) AS max_altitude
FROM s GROUP BY icao24, leg"""

TAKEOFF_LANDING_EVENTS_SQL = f"""WITH {FACTS_CTE},
p AS (SELECT icao24, last_contact, on_ground, longitude, latitude,
             lag(on_ground) OVER (PARTITION BY icao24
                                  ORDER BY last_contact, ingestion_time, on_ground, longitude, latitude) AS prev
      FROM facts WHERE on_ground IS NOT NULL)
SELECT icao24, last_contact AS event_time, CASE WHEN on_ground THEN 'landing' ELSE 'takeoff' END AS event,
       longitude, latitude
FROM p WHERE prev IS NOT NULL AND prev <> on_ground"""

IMPLAUSIBLE_JUMPS_SQL = f"""WITH {FACTS_CTE},
p AS (SELECT icao24, last_contact, longitude, latitude,
             lag(last_contact) OVER w AS plc, lag(longitude) OVER w AS plon, lag(latitude) OVER w AS plat
      FROM facts
      WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact, ingestion_time, longitude, latitude)),
d AS (SELECT icao24, plc AS from_time, last_contact AS to_time,
             2 * 6371000.0 * asin(least(1.0, sqrt(
               pow(sin((radians(latitude) - radians(plat)) / 2), 2)
               + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2)
             ))) AS distance_m
      FROM p WHERE plc IS NOT NULL AND plc <> last_contact)
SELECT icao24, from_time, to_time, distance_m, distance_m / (to_time - from_time) AS implied_speed
FROM d WHERE distance_m / (to_time - from_time) > 350"""

AIRCRAFT_TRACKS_SQL = f"""WITH {FACTS_CTE}
SELECT icao24, flight_date, count(*) AS n_points,
       list({{'last_contact': last_contact, 'longitude': longitude, 'latitude': latitude,
              'geo_altitude': geo_altitude}}
            ORDER BY last_contact NULLS LAST, ingestion_time NULLS LAST, longitude NULLS LAST,
                     latitude NULLS LAST, geo_altitude NULLS LAST) AS points
FROM facts GROUP BY icao24, flight_date"""

CALLSIGN_CHANGES_SQL = f"""WITH {FACTS_CTE},
p AS (SELECT icao24, last_contact, callsign,
             lag(callsign) OVER w AS pcs, lag(last_contact) OVER w AS plc
      FROM facts WHERE callsign IS NOT NULL AND callsign <> ''
      WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact, ingestion_time, callsign))
SELECT icao24, pcs AS from_callsign, callsign AS to_callsign, plc AS from_time, last_contact AS to_time
FROM p WHERE pcs IS NOT NULL AND pcs <> callsign AND last_contact - plc <= 1800"""

ROUTE_MATRIX_SQL = f"""WITH {FACTS_CTE},
k AS (SELECT DISTINCT icao24, last_contact, ingestion_time, on_ground, longitude, latitude FROM facts WHERE on_ground IS NOT NULL),
p AS (SELECT *, row_number() OVER w AS n, lag(on_ground) OVER w AS before, lead(on_ground) OVER w AS after,
             lag(longitude) OVER w AS x0, lag(latitude) OVER w AS y0, lead(longitude) OVER w AS x1, lead(latitude) OVER w AS y1
      FROM k WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact, ingestion_time, on_ground, longitude, latitude)),
a AS (SELECT *, sum(CASE WHEN on_ground THEN 1 ELSE 0 END) OVER (PARTITION BY icao24 ORDER BY n) AS run FROM p),
t AS (SELECT icao24, max(CASE WHEN before THEN x0 END) AS x0, max(CASE WHEN before THEN y0 END) AS y0,
             max(CASE WHEN after THEN x1 END) AS x1, max(CASE WHEN after THEN y1 END) AS y1
      FROM a WHERE NOT on_ground GROUP BY icao24, run)
SELECT floor(x0) AS from_lon, floor(y0) AS from_lat, floor(x1) AS to_lon, floor(y1) AS to_lat,
       count(*) AS trips, count(DISTINCT icao24) AS aircraft
FROM t WHERE x0 IS NOT NULL AND x1 IS NOT NULL GROUP BY ALL"""

FEED_GAPS_SQL = """WITH t AS (SELECT DISTINCT last_contact AS t FROM observations WHERE last_contact IS NOT NULL),
p AS (SELECT t, lag(t) OVER (ORDER BY t) AS t0 FROM t)
SELECT t0 AS gap_start, t AS gap_end, t - t0 AS seconds FROM p WHERE t - t0 > 900"""
