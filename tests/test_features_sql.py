"""Feature plans against reference SQL on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from matchform import queries
from matchform.operators import features, form, matches
from tests.oracle import assert_matches_sql

CASES = [
    ("match_side_stats", matches.MATCH_SIDE_STATS_SQL),
    ("match_attributes", matches.MATCH_ATTRIBUTES_SQL),
    ("match_table", matches.MATCH_TABLE_SQL),
    ("match_results", matches.MATCH_RESULTS_SQL),
    ("team_match_panel", form.TEAM_MATCH_PANEL_SQL),
    ("team_form", form.TEAM_FORM_SQL),
    ("rest_days", form.REST_DAYS_SQL),
    ("rolling_form", form.ROLLING_FORM_SQL),
    ("rolling_venue_form", form.ROLLING_VENUE_FORM_SQL),
    ("team_form_as_of", form.TEAM_FORM_AS_OF_SQL),
    ("match_form_joined", features.MATCH_FORM_JOINED_SQL),
    ("cold_start_matches", features.COLD_START_MATCHES_SQL),
    ("match_features", features.MATCH_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(queries, name)(spark, data_dir)
    n = assert_matches_sql(df, data_dir, sql)
    assert n > 0


@pytest.mark.parametrize("block_size", [25, 40, 97])
def test_blocked_windows_agree_with_plain_windows(spark, sf001, block_size):
    """Cutting each team's timeline into small blocks with a halo changes nothing."""
    matches_df = queries.match_table_of(spark, sf001)
    df = features.match_form_joined(matches_df, window=25, block_size=block_size)
    assert_matches_sql(df, sf001, features.MATCH_FORM_JOINED_SQL)


def test_short_window_frames(spark, sf001):
    """A three-match window reads exactly the previous three rows."""
    matches_df = queries.match_table_of(spark, sf001)
    df = form.team_form(matches_df, window=3, block_size=5)
    sql = "WITH" + form.team_form_ctes(3) + "\nSELECT " + ", ".join(form.TEAM_FORM_COLUMNS) + " FROM team_form"
    assert_matches_sql(df, sf001, sql)


def test_single_timelines_agree_with_the_joint_one(spark, sf001):
    matches_df = queries.match_table_of(spark, sf001)
    whole = "WITH" + form.team_form_ctes(3) + "\nSELECT {} FROM team_form"
    keys = ["match_id", "team", "is_home"]
    for df in (
        form.rest_days(matches_df, block_size=4),
        form.rolling_form(matches_df, window=3, block_size=5),
        form.rolling_venue_form(matches_df, window=3, block_size=5),
    ):
        assert df.columns[:3] == keys
        assert_matches_sql(df, sf001, whole.format(", ".join(df.columns)))
