"""Sequence analyses on the given tables against SQL."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from skymart.operators import history, positions, reports, sequences
from skymart.operators.facts import facts
from skymart.sources.tables import read_table

CASES = {
    "minutes": (positions.minute_positions, positions.MINUTE_POSITIONS_SQL),
    "history": (lambda o: history.versions(history.country_runs(o)).select(*history.HISTORY_COLUMNS), history.AIRCRAFT_HISTORY_SQL),
    "routes": (lambda o: sequences.route_matrix(facts(o)), sequences.ROUTE_MATRIX_SQL),
    "airlines": (lambda o: reports.airline_traffic(facts(o)), reports.AIRLINE_TRAFFIC_SQL),
    "gaps": (lambda o: sequences.feed_gaps(facts(o)), sequences.FEED_GAPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_analysis_matches_sql(spark, tables_dir, name):
    analysis, sql = CASES[name]
    assert_same_rows(analysis(read_table(spark, tables_dir, "observations")), tables_dir, sql)
