"""Upcoming-fixture features against reference SQL, also with tiny blocks."""

from __future__ import annotations

import pytest

from matchform import queries
from matchform.operators import upcoming
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_upcoming_fixture_features(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = queries.upcoming_fixture_features(spark, data_dir)
    assert assert_matches_sql(df, data_dir, upcoming.UPCOMING_FIXTURE_FEATURES_SQL) > 0


def test_upcoming_with_small_blocks_agrees(spark, sf001):
    matches = queries.match_table_of(spark, sf001)
    fixtures = queries.fixtures_of(spark, sf001)
    df = upcoming.upcoming_fixture_features(matches, fixtures, window=25, block_size=30)
    assert_matches_sql(df, sf001, upcoming.UPCOMING_FIXTURE_FEATURES_SQL)
