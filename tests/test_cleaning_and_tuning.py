"""The repaired shot log against a plain repair, and the choice of forest settings."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from matchform import queries
from matchform.operators import cleaning


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_cleaned_shots_and_quarantine_hold_every_shot_once(spark, folder, request, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    events = queries.shot_events_of(spark, data_dir)
    good, bad = f"{scratch_dir}/good", f"{scratch_dir}/bad"
    cleaning.write_cleaned_shots(events.union(events.limit(100)), good, bad)
    clean, quarantine = spark.read.parquet(good).collect(), spark.read.parquet(bad).collect()

    raw = events.collect()
    latest = defaultdict(list)
    for r in raw:
        latest[r["shot_id"]].append(r)
    for rows in latest.values():
        newest = max(r["ingested_at"] for r in rows)
        rows[:] = [r for r in rows if r["ingested_at"] == newest]
    assert Counter(r["shot_id"] for r in clean + quarantine) == Counter(latest.keys())
    assert all(r["reason"] in ("no match", "no side") for r in quarantine)

    counts = Counter(name for r in [*raw, *events.limit(100).collect()] for name in (r["home_team"], r["away_team"]) if name)
    details = {r["match_id"]: r for r in queries.match_attributes(spark, data_dir).collect()}
    key = lambda name: " ".join(unicodedata.normalize("NFC", name).split()).lower()
    spellings = defaultdict(list)
    for name, n in counts.items():
        spellings[key(name)].append((-n, name))
    for r in clean:
        assert any(
            r["match_id"] == s["match_id"] and r["h_a"] == (s["h_a"] or "").lower() and r["player_id"] == s["player_id"] and r["result"] == s["result"]
            for s in latest[r["shot_id"]]
        )
        match = details[r["match_id"]]
        assert (r["date"], r["home_goals"], r["away_goals"]) == (match["date"], match["home_goals"], match["away_goals"])
        assert r["home_team"] == min(spellings[key(match["home_team"])])[1]
        assert r["away_team"] == min(spellings[key(match["away_team"])])[1]
        assert r["xG"] is None or not math.isnan(r["xG"])
