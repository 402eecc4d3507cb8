"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Two fingerprints within ``max_bits`` of each other have a common value within half that distance of
both. So every fingerprint emits all values within half the distance, equal values meet in a
shuffle, and all that meet are linked to one of them. At most as many fingerprints can meet at a
value as it has neighbours, whatever the size of the input, and no pairs are listed.

All values within two bits are 2,081 for each fingerprint, more bytes than most texts have. A first
step therefore finds the fingerprints that can have a partner at all: one 32-bit half of a linked
pair differs in at most half of the bits, so the same search on the halves, with 66 values each,
loses none of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from freshcast.llm.components import connected_components
from freshcast.session import new_run_dir

_SHINGLES_AT_ONCE = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set where over half of their hashes have it.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint zero.
    """
    text = b" ".join(text.lower().split())
    if not text:
        return 0
    spaces = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 0x20)
    size = min(shingle_words, len(spaces) + 1)
    starts = np.concatenate([[0], spaces + 1])[:len(spaces) + 2 - size]
    ends = np.concatenate([spaces, [len(text)]])[size - 1:]
    votes = np.zeros(64, dtype=np.int64)
    for k in range(0, len(starts), _SHINGLES_AT_ONCE):
        bounds = zip(starts[k:k + _SHINGLES_AT_ONCE].tolist(), ends[k:k + _SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxh64_intdigest(text[a:b], 42) for a, b in bounds], dtype=np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(starts)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; a missing text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(compute, "id long, fingerprint long"))


def _ball(value: Column, radius: int, lowest: int = 0, bits: int = 64) -> Column:
    """All values within ``radius`` bits, changing only ``bits`` bits from ``lowest`` on."""
    masks = [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(lowest, lowest + bits), n)]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    return F.explode(F.transform(F.lit(signed).cast("array<long>"), lambda mask: value.bitwiseXOR(mask)))


def _with_partner(nodes: DataFrame, max_bits: int) -> DataFrame:
    """The rows whose fingerprint nearly agrees with another one in one of its halves."""
    radius, halves = (max_bits // 2 + 1) // 2, []
    for lowest in (0, 32):
        half = F.col("fingerprint").bitwiseAND(F.lit(np.array([0xFFFFFFFF << lowest], dtype=np.uint64).view(np.int64).item()))
        halves.append(nodes.select("node", "fingerprint", F.lit(lowest).alias("half"), _ball(half, radius, lowest, 32).alias("value")))
    values = halves[0].unionByName(halves[1])
    shared = values.groupBy("half", "value").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a <> b")
    return values.join(shared, ["half", "value"], "left_semi").select("node", "fingerprint").distinct()


def near_duplicates(docs: DataFrame, max_bits: int = 4, shingle_words: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every row's id, fingerprint (16 hexadecimal digits) and component_id, the smallest id reachable over links.

    Fingerprints link when at most ``max_bits`` (an even number) of their bits differ. Empty and
    missing texts share fingerprint zero. Rows that repeat an id keep a row each. Rows without an id
    are fingerprinted, but link only to equal fingerprints. Other columns are ignored.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    spark = docs.sparkSession
    path = new_run_dir(spark, "simhash")
    fingerprints(docs, shingle_words, id_col, text_col).write.parquet(f"{path}/fingerprints")
    prints = spark.read.parquet(f"{path}/fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("node"))
    _with_partner(nodes.filter("node is not null"), max_bits).write.parquet(f"{path}/candidates")
    candidates = spark.read.parquet(f"{path}/candidates").repartition(spark.sparkContext.defaultParallelism * 4)
    near = candidates.select("node", _ball(F.col("fingerprint"), max_bits // 2).alias("value"))
    links = near.withColumn("other", F.min("node").over(Window.partitionBy("value"))).filter("node <> other").select("node", "other")
    components = connected_components(links)
    grouped = (nodes.join(components, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(grouped, "fingerprint")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
