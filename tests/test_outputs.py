"""A rerun into the same folder replaces what the folder holds."""

import os

import pyarrow.parquet as pq
import pytest

from freshcast.jobs import aggregates, exports, features, ingest
from freshcast.session import new_run_dir
from freshcast.sources import sinks
from tests.conftest import TABLES

STORED = [aggregates.partition_sales_by_week, aggregates.partition_requests_by_week, features.training_table_next_week,
          features.training_table_two_weeks, features.scoring_table]
TEXT = [exports.export_baskets_text, exports.export_pair_counts_text, exports.export_popularity_text, exports.export_feature_rows_text]


@pytest.fixture(scope="module")
def halved_dir(small_dir, tmp_path_factory):
    """The small tables with every other row left out."""
    folder = tmp_path_factory.mktemp("halved")
    for name in TABLES:
        table = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
        pq.write_table(table.take(list(range(0, len(table), 2))), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", STORED, ids=lambda job: job.__name__)
def test_stored_tables(spark, small_dir, halved_dir, job):
    out = new_run_dir(spark, "rerun")
    before = job(spark, small_dir, out_dir=out).count()
    result = job(spark, halved_dir, out_dir=out)
    stored = spark.read.parquet(sinks.current_version(spark, out))
    assert 0 < result.count() < before
    assert stored.select(result.columns).exceptAll(result).isEmpty() and stored.count() == result.count()


@pytest.mark.parametrize("job", TEXT, ids=lambda job: job.__name__)
def test_text_folders(spark, small_dir, halved_dir, job):
    out = new_run_dir(spark, "rerun")
    before = job(spark, small_dir, out_dir=out).count()
    result = job(spark, halved_dir, out_dir=out).select("line")
    folder = sinks.current_version(spark, out)
    assert all(name.startswith("week") for name in os.listdir(folder))
    stored = spark.read.text(f"{folder}/week*").toDF("line")
    assert stored.count() == result.count() != before
    assert stored.exceptAll(result).isEmpty()


def test_ingested_text(spark, small_dir, halved_dir):
    out = new_run_dir(spark, "rerun")
    before = ingest.ingest_sales_text(spark, small_dir, out_dir=out).count()
    result = ingest.ingest_sales_text(spark, halved_dir, out_dir=out)
    folder = sinks.current_version(spark, out)
    assert spark.read.parquet(f"{folder}/rows").count() == result.count() < before
    assert not spark.read.parquet(f"{folder}/rejected").isEmpty()
