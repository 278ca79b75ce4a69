"""Tasks over stored tables keep their size, however large the table is."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from matchform import queries
from matchform.operators import fixtures, quality
from matchform.session import in_bounded_tasks


def rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_equal_keys_share_a_task_and_tasks_keep_their_size(spark):
    rows = in_bounded_tasks(spark.range(4000).select((F.col("id") % 1000).alias("key")), "key", 200)
    places = rows.withColumn("task", F.spark_partition_id()).distinct()
    assert places.count() == 1000
    assert len(rows_by_task(rows)) == 20 and max(rows_by_task(rows)) < 600


def latest_fixtures(spark, data_dir):
    return fixtures.latest_fixture_state(queries.fixtures_of(spark, data_dir))


@pytest.mark.parametrize("module,job", [(fixtures, latest_fixtures), (quality, queries.repeated_shot_rows)])
def test_reports_on_large_tables_use_more_tasks(spark, sf001, monkeypatch, module, job):
    expected = sorted(map(str, job(spark, sf001).collect()))
    monkeypatch.setattr(module, "in_bounded_tasks", partial(in_bounded_tasks, rows_per_task=50))
    found = job(spark, sf001)
    assert found.rdd.getNumPartitions() >= 20
    assert sorted(map(str, found.collect())) == expected
