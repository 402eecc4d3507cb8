"""File-order positions, row slices, holdout roles and head rows."""

from freshcast.jobs.legacy import first_rows, holdout_roles, slice_positions
from freshcast.operators import ranks


def positioned(spark):
    rows = [("a", "p/part-00001", 3), ("a", "p/part-00000", 7), ("a", "p/part-00000", 2),
            ("a", "p/part-00001", 1), ("b", "q/part-00000", 5), ("a", "p/part-00000", 9),
            ("a", "p/part-00002", 4), ("a", "p/part-00001", 8), ("a", "p/part-00000", 3), ("a", "p/part-00002", 1)]
    df = spark.createDataFrame(rows, "horizon string, path string, line_no long")
    return ranks.file_positions(df, ["horizon"])


def test_positions_follow_path_then_line(spark):
    got = [(r.horizon, r.path, r.line_no, r.position) for r in positioned(spark).orderBy("horizon", "position").collect()]
    expected_a = sorted((p, l) for h, p, l, _ in got if h == "a")
    assert [(p, l) for h, p, l, _ in got if h == "a"] == expected_a
    assert [pos for h, _, _, pos in got if h == "a"] == list(range(9))
    assert [pos for h, _, _, pos in got if h == "b"] == [0]


def test_slices_and_roles(spark):
    df = positioned(spark).where("horizon = 'a'")
    assert sorted(r.position for r in slice_positions(df, 0, 3).collect()) == [0, 1, 2, 3]
    assert sorted(r.position for r in slice_positions(df, 3, -1).collect()) == list(range(3, 9))
    assert slice_positions(df, 0, 0).count() == 9
    assert slice_positions(df, 20, 30).count() == 0
    roles = {r.position: r.role for r in holdout_roles(df, 3).collect()}
    assert [roles[i] for i in range(9)] == ["holdout"] * 3 + ["train"] * 6


def test_head_rows(spark):
    df = positioned(spark).withColumnRenamed("horizon", "week")
    assert first_rows(df, "week", 3).where("week = 'a'").count() == 3
    assert first_rows(df, "week", 0).count() == 10
    kept = sorted((r.path, r.line_no) for r in first_rows(df, "week", 2).where("week = 'a'").collect())
    assert kept == [("p/part-00000", 2), ("p/part-00000", 3)]
