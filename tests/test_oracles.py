"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt

import pytest

from freshcast.jobs import evaluation
from tests.conftest import duck


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    return value


def compare(spark_df, con, sql):
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    expected = sorted(tuple(normal(v) for v in r) for r in result.fetchall())
    got = sorted(tuple(normal(v) for v in r) for r in spark_df.select(*columns).collect())
    assert len(got) == len(expected)
    assert got == expected


def test_validation_report_matches_reference_sql(spark, medium_dir):
    compare(evaluation.validation_report(spark, medium_dir), duck(medium_dir), evaluation.VALIDATION_REPORT_SQL)
