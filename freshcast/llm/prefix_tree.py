"""The tree of shared beginnings of conversations, and what a model saves by reading each of them once.

Every conversation becomes a row with its turns in columns. A ROLLUP over these columns groups all
beginnings of all lengths at once, and grouping_id tells how long each is. Conversations that go on and
still share their beginning continue in a further, wider block of columns, grouped by the node they have
reached. What only one conversation says needs no grouping. So jobs are added by the length of shared
beginnings, not by that of conversations, and copies are combined before they are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshcast.llm.mixing import word_count
from freshcast.session import new_run_dir

#: Turns in the first block of columns; each further one is twice as wide, up to the second number.
WIDTHS = (8, 32)
#: Turn numbers of one conversation that are put in order together.
RANGE = 4096


@dataclass(frozen=True)
class PrefixTree:
    """``nodes``: a row for each distinct beginning, named by its depth and ``conv_id``, the smallest conversation that has it:

    parent_conv_id, n_convs (conversations that begin so), n_children, n_leaves (nodes without children in its subtree) and
    saved_tokens (words of the subtree's last turns that need no second reading). ``ends``: the node (node_conv_id, depth) at
    which each conv_id ends.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): every turn with its place in the conversation, from 1.

    In order of turn (missing first), role and text; missing roles and texts are empty. Repeated rows are repeated turns. Rows
    without a conversation id belong to none and are left out. A long conversation is ordered in ranges of turn numbers.
    """
    rows = turns.filter("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                                                      F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("range", F.coalesce(F.floor(F.col("turn") / RANGE), F.lit(-1 << 62)))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("conv_id", "range").agg(F.count("*").alias("rows")).withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy("turn", "role", "text"))
    return (rows.withColumn("place", place).join(starts, ["conv_id", "range"])
            .select("conv_id", (F.col("start") + F.col("place")).alias("position"), "role", "text"))


def _roll_up(block: DataFrame, start: int, aggregates: str) -> DataFrame:
    """``aggregates`` for every beginning that ends in ``block``, whose first column stands for turn ``start`` + 1.

    ``path`` holds the block's turns up to there, then nulls. Groups of conversations that ended earlier are no beginnings.
    """
    turns = [c for c in block.columns if c.startswith("turn_")]
    grouped = block.sparkSession.sql(f"""
        SELECT node, array({', '.join(turns)}) AS path, {len(turns)} - bit_count(grouping_id()) AS level,
               count(*) AS n_convs, min(conv_id) AS conv_id, {aggregates}
        FROM {{block}} GROUP BY node, ROLLUP({', '.join(turns)})""", block=block)
    begins = F.col("level") == 0 if start == 0 else F.lit(False)
    return grouped.filter(begins | F.get("path", F.col("level") - 1).isNotNull()).withColumn("depth", (F.col("level") + start).cast("long"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree over ``turns`` (conv_id, turn, role, text), ordered as by ``number_turns``; other columns are ignored.

    ``conversations`` (conv_id) can name further ones, which have no turns. Without any conversation the tree is empty.
    """
    spark = turns.sparkSession
    path = new_run_dir(spark, "prefix_tree")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    said = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    steps = stored(number_turns(turns).select("conv_id", "position", said.alias("said"), word_count(F.col("text")).alias("words")), "steps")
    lengths = steps.groupBy("conv_id").agg(F.max("position").alias("length"))
    if conversations is not None:
        silent = conversations.filter("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("length"))
        lengths = lengths.unionByName(silent).groupBy("conv_id").agg(F.max("length").alias("length"))
    lengths = stored(lengths, "lengths")

    # The tree's shape, block by block.
    waiting = lengths.withColumn("node", F.lit(lengths.agg(F.min("conv_id")).first()[0]).cast("long"))
    blocks, nodes, ends, tails, start = [], [], [], [], 0
    for number in count():
        width = min(WIDTHS[0] << number, WIDTHS[1])
        at = [F.col("position") == start + k for k in range(1, width + 1)]
        columns = [F.max(F.when(here, F.col("said"))).alias(f"turn_{k:02}") for k, here in enumerate(at)]
        words = F.array(*[F.coalesce(F.max(F.when(here, F.col("words"))), F.lit(0)) for here in at]).alias("words")
        before = F.coalesce(F.sum(F.when(F.col("position") <= start, F.col("words"))), F.lit(0)).alias("before")
        in_columns = steps.filter(F.col("position") <= start + width).groupBy("conv_id").agg(*columns, words, before)
        block = stored(waiting.join(in_columns, "conv_id", "left"), f"blocks/{number}")
        found = stored(_roll_up(block, start, "any_value(length) AS one_length"), f"nodes/{number}")
        own = F.array(*[c for c in block.columns if c.startswith("turn_")]).alias("path")
        placed = stored(block.select("node", own, F.col("conv_id").alias("member"), "length").join(found, ["node", "path"])
                        .select("member", "length", "conv_id", "n_convs"), f"placed/{number}")

        last, parent = found.select("node", "path", F.col("conv_id").alias("parent")), F.transform("path", lambda t, k: F.when(k < F.col("level") - 1, t))
        shallow = found.filter("level <= 1").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("node")))
        deep = (found.filter("level > 1").withColumn("path", parent).join(last, ["node", "path"]).withColumnRenamed("parent", "parent_conv_id"))
        nodes += [part.select("conv_id", "depth", "parent_conv_id") for part in (shallow, deep)]
        start += width
        longer = F.col("length") > start
        ends.append(placed.filter(~longer | (F.col("n_convs") == 1)).select(F.col("member").alias("conv_id"), F.col("conv_id").alias("node_conv_id"), F.col("length").alias("depth")))
        alone = placed.filter(longer & (F.col("n_convs") == 1)).select("conv_id")
        tails.append(steps.filter(F.col("position") > start).join(alone, "conv_id")
                     .select("conv_id", F.col("position").alias("depth"), F.col("conv_id").alias("parent_conv_id")))
        blocks.append((block, start - width))
        waiting = placed.filter(longer & (F.col("n_convs") > 1)).select(F.col("member").alias("conv_id"), "length", F.col("conv_id").alias("node"))
        if waiting.isEmpty():
            break

    shape = stored(_union(nodes + tails), "shape")
    children = stored(shape.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                      .agg(F.count("*").alias("n_children")), "children")

    # A conversation has nodes of its own from some depth on. Its earlier words are what others have read before, and it
    # has one leaf at most. Both add up over the conversations of any subtree.
    first = shape.groupBy("conv_id").agg(F.min("depth").alias("first"))
    leaves = shape.join(children, ["conv_id", "depth"], "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    shared = (steps.join(first, "conv_id", "left").filter("first is null or position < first").groupBy("conv_id").agg(F.sum("words").alias("shared")))
    parts = lengths.select("conv_id").join(shared, "conv_id", "left").join(leaves, "conv_id", "left").na.fill(0, ["shared", "leaf"])
    sums = []
    for block, begin in blocks:
        totals = _roll_up(block.join(parts, "conv_id"), begin, """sum(leaf) AS n_leaves, sum(shared) - min_by(shared, conv_id) AS shared,
                          coalesce(any_value(before), 0) AS before, any_value(words) AS words""")
        read = F.col("before") + F.aggregate(F.slice(F.coalesce("words", F.array().cast("array<bigint>")), 1, F.greatest(F.col("level") - 1, F.lit(0))), F.lit(0).cast("long"), lambda a, b: a + b)
        sums.append(totals.select("conv_id", "depth", "n_convs", "n_leaves", (F.col("shared") - (F.col("n_convs") - 1) * read).alias("saved_tokens")))
    one = F.lit(1).cast("long")
    sums += [tail.select("conv_id", "depth", one.alias("n_convs"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens")) for tail in tails]
    result = (_union(sums).join(shape, ["conv_id", "depth"]).join(children, ["conv_id", "depth"], "left").na.fill(0, ["n_children"])
              .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    return PrefixTree(result, _union(ends))


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for table in others:
        first = first.unionByName(table)
    return first
