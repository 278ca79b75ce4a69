"""Team-name variants against a brute-force check, including made-up spellings."""

from __future__ import annotations

import unicodedata
from collections import Counter

from matchform import queries
from matchform.operators import quality
from tests.oracle import duckdb_rows


def brute_force_variants(names: Counter) -> set[tuple[str, str, int]]:
    keys: dict[str, set[str]] = {}
    for spelling in names:
        keys.setdefault(unicodedata.normalize("NFC", spelling).strip().lower(), set()).add(spelling)
    return {(k, s, names[s]) for k, spellings in keys.items() if len(spellings) > 1 for s in spellings}


def test_variants_match_brute_force(spark, odd_dir):
    got = {tuple(r) for r in queries.team_name_variants(spark, odd_dir).collect()}
    _, rows = duckdb_rows(odd_dir, "SELECT home_team, away_team FROM shot_events")
    names = Counter()
    for home, away in rows:
        if home is not None:
            names[home] += 1
        if away is not None:
            names[away] += 1
    assert got == brute_force_variants(names)
    assert got


def test_decomposed_accents_and_case_fold_together(spark):
    # Made-up spellings for the test: composed, decomposed, upper case, trailing space.
    composed = "Académica"
    decomposed = unicodedata.normalize("NFD", composed)
    rows = [(composed, "X"), (decomposed, "X"), ("ACADÉMICA ", "X"), ("Other", "Y")]
    events = spark.createDataFrame(rows, "home_team string, away_team string")
    got = {(r["spelling"], r["n_rows"]) for r in quality.team_name_variants(events).collect()}
    assert got == {(composed, 1), (decomposed, 1), ("ACADÉMICA ", 1)}
