"""Report jobs over a tables folder: each reads the observations (and, where
needed, the aircraft dimension) and returns one dashboard or KPI dataset.

Every function takes ``(spark, tables)``, where ``tables`` is a folder of
Parquet tables named ``<table>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators import approx, encounters, kpis, models, positions, quality, reports, sequences, star
from skymart.operators import facts as fx
from skymart.sources.tables import new_work_dir, read_table


def _facts(spark: SparkSession, tables: str) -> DataFrame:
    return fx.facts(read_table(spark, tables, "observations"))


def hourly_kpi(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly traffic KPIs per UTC date and hour, over all dates."""
    return kpis.hourly_kpi(_facts(spark, tables))


def hourly_kpi_in_box(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly traffic KPIs over facts inside the fetch area only."""
    return kpis.hourly_kpi(reports.within_bbox(_facts(spark, tables)))


def aircraft_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot count, mean speed and top altitude per aircraft over all history."""
    return _written(kpis.aircraft_activity(_facts(spark, tables)), "aircraft_activity")


def latest_position(spark: SparkSession, tables: str) -> DataFrame:
    """Each aircraft's position from its most recently loaded fact."""
    return _written(kpis.latest_position(_facts(spark, tables), by="ingestion"), "latest_position")


def _written(mart: DataFrame, name: str) -> DataFrame:
    """Write a mart as a table of its own and read it back."""
    path = f"{new_work_dir(mart.sparkSession, 'mart')}/{name}"
    mart.write.parquet(path)
    return mart.sparkSession.read.schema(mart.schema).parquet(path)


def latest_position_by_event(spark: SparkSession, tables: str) -> DataFrame:
    """Each aircraft's position from its most recent event time."""
    return kpis.latest_position(_facts(spark, tables), by="event")


def ground_air_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Facts on the ground, in the air and unknown per UTC date."""
    return kpis.ground_air_counts(_facts(spark, tables))


def observation_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Each fact with its UTC event time, date and hour."""
    return fx.observation_calendar(read_table(spark, tables, "observations"))


def traffic_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Observations per UTC hour bucket."""
    return reports.traffic_volume(_facts(spark, tables), grain="hour")


def altitude_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Mean geometric altitude per UTC day bucket."""
    return reports.altitude_trend(_facts(spark, tables), grain="day")


def flights_vs_speed(spark: SparkSession, tables: str) -> DataFrame:
    """Observation count against mean speed per UTC date and hour."""
    return reports.flights_vs_speed(_facts(spark, tables))


def in_air_percent(spark: SparkSession, tables: str) -> DataFrame:
    """Percentage of facts reported airborne."""
    return reports.in_air_percent(_facts(spark, tables))


def air_ground_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Airborne against grounded facts, for a gauge."""
    return reports.air_ground_ratio(_facts(spark, tables))


def total_flights(spark: SparkSession, tables: str) -> DataFrame:
    """Total observations with distinct aircraft beside it."""
    return reports.total_flights(_facts(spark, tables))


def peak_hours(spark: SparkSession, tables: str) -> DataFrame:
    """The five busiest UTC date-hours."""
    return reports.peak_hours(_facts(spark, tables), k=5)


def geo_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Facts per one-degree grid cell."""
    return reports.geo_heatmap(_facts(spark, tables), cell_degrees=1.0)


def hourly_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Fact count and share per UTC hour of day."""
    return reports.hourly_distribution(_facts(spark, tables))


def live_map(spark: SparkSession, tables: str) -> DataFrame:
    """Newest position of aircraft heard in the 30 minutes up to 2024-03-16 00:15 UTC."""
    return reports.live_map(_facts(spark, tables), as_of="2024-03-16 00:15:00", max_age=1800)


def latest_positions_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Latest positions with the country from the merged aircraft dimension."""
    return reports.latest_positions_by_country(read_table(spark, tables, "observations"), read_table(spark, tables, "aircraft_dim"))


def altitude_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Aircraft per 1000 m band of latest altitude."""
    return reports.altitude_bands(_facts(spark, tables), width=1000)


def country_hourly_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Facts and distinct aircraft per country, UTC date and hour."""
    return reports.country_hourly_traffic(_facts(spark, tables))


def distinct_aircraft_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct aircraft and facts per UTC date and hour."""
    return reports.distinct_aircraft_per_hour(_facts(spark, tables))


def busiest_cells_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """The three busiest one-degree cells of each UTC date and hour."""
    return reports.busiest_cells_per_hour(_facts(spark, tables), k=3, cell_degrees=1.0)


def aircraft_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per aircraft and UTC date: count, mean speed, top altitude, first and last contact."""
    return reports.aircraft_daily_activity(_facts(spark, tables))


def stale_aircraft(spark: SparkSession, tables: str) -> DataFrame:
    """Aircraft silent for six hours or more before 2024-03-24 00:00 UTC."""
    return reports.stale_aircraft(_facts(spark, tables), as_of="2024-03-24 00:00:00", max_age=21600)


def within_bbox(spark: SparkSession, tables: str) -> DataFrame:
    """Observations inside the fetch area, edges included."""
    return reports.within_bbox(read_table(spark, tables, "observations"))


def distinct_aircraft(spark: SparkSession, tables: str) -> DataFrame:
    """One row per address with the country of its earliest contact."""
    return star.distinct_aircraft(read_table(spark, tables, "observations"))


def distinct_times(spark: SparkSession, tables: str) -> DataFrame:
    """One time-dimension row per distinct event second."""
    return star.distinct_times(read_table(spark, tables, "observations"))


def repeated_states(spark: SparkSession, tables: str) -> DataFrame:
    """States seen in two or more observation rows."""
    return quality.repeated_states(read_table(spark, tables, "observations"))


def country_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Addresses reporting more than one country."""
    return quality.country_conflicts(read_table(spark, tables, "observations"))


def quality_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per loaded file: row count, missing or suspicious values and exact repeats."""
    return quality.quality_by_file(read_table(spark, tables, "observations"))


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per event date and load date, with the delay in days."""
    return quality.late_arrivals(read_table(spark, tables, "observations"))


def file_ledger_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files, loaded rows and ledger entries reconciled per path."""
    raw = read_table(spark, tables, "raw_snapshots")
    json_paths = raw.where(F.col("source_file").endswith(".json"))
    return quality.file_ledger_audit(
        json_paths, read_table(spark, tables, "file_ledger"), read_table(spark, tables, "observations"),
    )


def flight_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Legs of each address separated by contact gaps over 30 minutes."""
    return sequences.flight_legs(_facts(spark, tables), gap=1800)


def takeoff_landing_events(spark: SparkSession, tables: str) -> DataFrame:
    """Takeoffs and landings from changes of the surface flag."""
    return sequences.takeoff_landing_events(_facts(spark, tables))


def implausible_jumps(spark: SparkSession, tables: str) -> DataFrame:
    """Consecutive positions implying more than 350 m/s."""
    return sequences.implausible_jumps(_facts(spark, tables), max_speed=350.0)


def aircraft_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Time-ordered positions per address and UTC date."""
    return sequences.aircraft_tracks(_facts(spark, tables))


def approx_distinct_aircraft_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct aircraft per UTC date and hour."""
    return approx.approx_distinct_aircraft_per_hour(_facts(spark, tables))


def approx_velocity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate speed quantiles per UTC date and hour."""
    return approx.approx_velocity_quantiles(_facts(spark, tables))


def approx_top_aircraft(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most heard addresses with estimated counts."""
    return approx.approx_top_aircraft(_facts(spark, tables), k=10)


def hotspot_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Eight k-means hotspots of airborne positions, at a fixed point."""
    return models.hotspot_clusters(_facts(spark, tables), k=8)


def on_ground_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """The surface flag predicted for every fact and filled in where missing."""
    return models.on_ground_imputation(_facts(spark, tables))


def hourly_traffic_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Facts per UTC hour forecast for the day after the history."""
    return models.hourly_traffic_forecast(_facts(spark, tables), window_days=7)


def emergency_squawks(spark: SparkSession, tables: str) -> DataFrame:
    """Aircraft reporting an emergency transponder code, with first and last contact."""
    return reports.emergency_squawks(_facts(spark, tables))


def callsign_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Call-sign changes of one address within a leg (under 30 minutes apart)."""
    return sequences.callsign_changes(_facts(spark, tables), gap=1800)


def close_encounters(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of aircraft closer than the usual separation, per UTC date."""
    return encounters.close_encounters(read_table(spark, tables, "observations"))


def route_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Trips between one-degree cells where aircraft were last and next seen on the ground."""
    return sequences.route_matrix(_facts(spark, tables), cell_degrees=1.0)


def feed_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Periods of more than 15 minutes without any report."""
    return sequences.feed_gaps(_facts(spark, tables), gap=900)


def minute_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Every aircraft's position at each full minute."""
    return positions.minute_positions(read_table(spark, tables, "observations"))


def simplified_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Tracks thinned out to the points a map needs, exact to a kilometre."""
    return positions.simplified_tracks(read_table(spark, tables, "observations"), max_error=1000.0)


def airline_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Observations, aircraft and mean speed per airline and UTC date."""
    return reports.airline_traffic(_facts(spark, tables))
