"""Readers and writers for the football tables and the stored feature table."""

from matchform.sources.shots import (
    FEATURE_INPUT_COLUMNS,
    SHOT_EVENTS_SCHEMA,
    load_shots,
    read_shot_events,
)
from matchform.sources.tables import read_table, table_path

__all__ = [
    "FEATURE_INPUT_COLUMNS",
    "SHOT_EVENTS_SCHEMA",
    "load_shots",
    "read_shot_events",
    "read_table",
    "table_path",
]
