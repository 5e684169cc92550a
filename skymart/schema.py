"""Column layouts of the raw, clean, star-schema and mart tables.

A state vector is positional: slot ``i`` of each element of a snapshot's
``states`` array holds the ``i``-th field below. Only slots 0-16 are read; an
optional 18th slot (aircraft category) is ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seventeen state-vector slots, in slot order, with the type each decodes to.
STATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("heading", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("sensors", T.StringType()),
    ("geo_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
    ("spi", T.BooleanType()),
    ("position_source", T.IntegerType()),
]

STATE_COLUMNS: list[str] = [name for name, _ in STATE_FIELDS]

# A clean observation: the decoded state plus two audit columns.
OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in STATE_FIELDS]
    + [
        T.StructField("ingestion_time", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)
OBSERVATION_COLUMNS: list[str] = OBSERVATION_SCHEMA.fieldNames()

# The parsed envelope of one snapshot response. Slots keep their JSON text.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("states", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("processed_at", T.TimestampNTZType()),
    ]
)

AIRCRAFT_DIM_SCHEMA = T.StructType(
    [
        T.StructField("aircraft_key", T.LongType()),
        T.StructField("icao24", T.StringType()),
        T.StructField("origin_country", T.StringType()),
    ]
)

TIME_DIM_SCHEMA = T.StructType(
    [
        T.StructField("time_key", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

FACT_COLUMNS: list[str] = [
    "aircraft_key",
    "time_key",
    "longitude",
    "latitude",
    "geo_altitude",
    "velocity",
    "vertical_rate",
    "on_ground",
    "ingestion_time",
]

HOURLY_KPI_COLUMNS: list[str] = [
    "flight_date",
    "hour",
    "total_flights",
    "avg_velocity",
    "avg_altitude",
    "flights_on_ground",
    "flights_in_air",
]

# The area the poller requests: latitude 6 to 37.5, longitude 68 to 97.5 (degrees).
FETCH_AREA = {"lat_min": 6.0, "lat_max": 37.5, "lon_min": 68.0, "lon_max": 97.5}
