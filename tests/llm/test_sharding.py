"""Shards by rendezvous hashing. All records are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from freshcast.llm.sharding import read_shards, shard_of, write_shards

SCHEMA = "doc_id long, text string, shard string, slot long, _metadata string"


def shards(spark, n, weights):
    return [r[0] for r in spark.range(n).select(shard_of(F.col("id"), weights)).collect()]


def test_shards_fill_by_weight(spark):
    found = Counter(shards(spark, 60_000, [1, 2, 0, 3]))
    assert set(found) == {0, 1, 3}
    assert all(abs(found[k] - 10_000 * w) < 500 for k, w in ((0, 1), (1, 2), (3, 3)))


def test_few_records_move(spark):
    before, more, fewer = (shards(spark, 24_000, w) for w in ([1] * 5, [1] * 6, [1, 1, 0, 1, 1]))
    moved = [b for a, b in zip(before, more) if a != b]
    assert set(moved) == {5} and 3_500 < len(moved) < 4_500
    assert {a for a, b in zip(before, fewer) if a != b} == {2}


def test_shards_hold_every_record_once(spark, tmp_path):
    """With missing and repeated keys, repeated records, odd texts and columns named like the function's own."""
    rows = [(k % 50 or None, f"text {k}", "old", k, "x") for k in range(500)]
    rows += [(None, None, None, 1, None)] * 300 + [(7, "", "a", 2, "b")] * 300 + [(8, "long é " * 100_000, "a", 3, "b")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    write_shards(docs, f"{tmp_path}/shards", [1] * 4)
    found = read_shards(spark, f"{tmp_path}/shards", docs.schema, ["doc_id", "text", F.col("slot").alias("old_slot"), F.col("_metadata").alias("old_metadata")]).collect()
    assert Counter((r.doc_id, r.text, r.old_slot, r.old_metadata) for r in found) == Counter((i, t, s, m) for i, t, _, s, m in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(len({r.shard for r in found if r.doc_id == i}) == 1 for i in {r.doc_id for r in found})


def test_no_records(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    write_shards(docs, f"{tmp_path}/shards", [1, 1])
    assert read_shards(spark, f"{tmp_path}/shards", docs.schema, ["doc_id"]).collect() == []
    with pytest.raises(ValueError):
        shard_of(F.col("doc_id"), [0, 0])
