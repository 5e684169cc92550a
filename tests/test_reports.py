"""Report and KPI jobs against their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from skymart.operators import facts, kpis, reports, star
from skymart.plans import reports as jobs

CASES = {
    "hourly_kpi": (jobs.hourly_kpi, kpis.HOURLY_KPI_SQL),
    "hourly_kpi_in_box": (jobs.hourly_kpi_in_box, kpis.HOURLY_KPI_IN_BOX_SQL),
    "aircraft_activity": (jobs.aircraft_activity, kpis.AIRCRAFT_ACTIVITY_SQL),
    "latest_position": (jobs.latest_position, kpis.LATEST_POSITION_SQL),
    "latest_position_by_event": (jobs.latest_position_by_event, kpis.LATEST_POSITION_BY_EVENT_SQL),
    "ground_air_counts": (jobs.ground_air_counts, kpis.GROUND_AIR_COUNTS_SQL),
    "observation_calendar": (jobs.observation_calendar, facts.OBSERVATION_CALENDAR_SQL),
    "traffic_volume": (jobs.traffic_volume, reports.TRAFFIC_VOLUME_SQL),
    "altitude_trend": (jobs.altitude_trend, reports.ALTITUDE_TREND_SQL),
    "flights_vs_speed": (jobs.flights_vs_speed, reports.FLIGHTS_VS_SPEED_SQL),
    "in_air_percent": (jobs.in_air_percent, reports.IN_AIR_PERCENT_SQL),
    "air_ground_ratio": (jobs.air_ground_ratio, reports.AIR_GROUND_RATIO_SQL),
    "total_flights": (jobs.total_flights, reports.TOTAL_FLIGHTS_SQL),
    "peak_hours": (jobs.peak_hours, reports.PEAK_HOURS_SQL),
    "geo_heatmap": (jobs.geo_heatmap, reports.GEO_HEATMAP_SQL),
    "hourly_distribution": (jobs.hourly_distribution, reports.HOURLY_DISTRIBUTION_SQL),
    "live_map": (jobs.live_map, reports.LIVE_MAP_SQL),
    "latest_positions_by_country": (jobs.latest_positions_by_country, reports.LATEST_POSITIONS_BY_COUNTRY_SQL),
    "altitude_bands": (jobs.altitude_bands, reports.ALTITUDE_BANDS_SQL),
    "country_hourly_traffic": (jobs.country_hourly_traffic, reports.COUNTRY_HOURLY_TRAFFIC_SQL),
    "distinct_aircraft_per_hour": (jobs.distinct_aircraft_per_hour, reports.DISTINCT_AIRCRAFT_PER_HOUR_SQL),
    "busiest_cells_per_hour": (jobs.busiest_cells_per_hour, reports.BUSIEST_CELLS_PER_HOUR_SQL),
    "aircraft_daily_activity": (jobs.aircraft_daily_activity, reports.AIRCRAFT_DAILY_ACTIVITY_SQL),
    "stale_aircraft": (jobs.stale_aircraft, reports.STALE_AIRCRAFT_SQL),
    "within_bbox": (jobs.within_bbox, reports.WITHIN_BBOX_SQL),
    "emergency_squawks": (jobs.emergency_squawks, reports.EMERGENCY_SQUAWKS_SQL),
    "distinct_aircraft": (jobs.distinct_aircraft, star.DISTINCT_AIRCRAFT_SQL),
    "distinct_times": (jobs.distinct_times, star.DISTINCT_TIMES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("name", ["hourly_kpi", "latest_position", "distinct_aircraft", "country_hourly_traffic"])
def test_report_matches_sql_on_odd_rows(spark, odd_tables_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_tables_dir), odd_tables_dir, sql)
