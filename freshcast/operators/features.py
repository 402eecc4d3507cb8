"""Lagged demand, related-item scores and the 32-feature tables.

For history weeks H (slot s is H[s-1]), client c and item i (a product or a depot):

- D(w, c, i): c's summed demand for i in week w.
- W(i, j): affinity summed over H (see ``pairs``).
- Rel(w, c, i): the values W(i, j) * D(w, c, j) for every item j that c had in week w with
  W(i, j) > 0 (j = i included), sorted descending, cut to k and padded with zeros.

A target row (c, product p, depot d) gets, per slot, D(H[s], c, p), the top 3 Rel for p,
D(H[s], c, d) and the top Rel for d; then the popularity of p and of d over H. Absent values are 0.

Plan: the features of a target depend only on its (client, item) key, so they are computed once
per distinct key and joined back to the target rows. A key is joined first to its client's
history (fan-out bounded by the client's distinct items in the history weeks) and only then to
the affinity edges, so the graph degree of popular items never multiplies the row count. One
aggregate per key then yields every slot's lag and top-k at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshcast.operators import skew
from freshcast.operators.demand import ITEM_KINDS, popularity_window
from freshcast.operators.pairs import affinity_from_history, basket_item_stats, client_history, symmetric_weights
from freshcast.spec import FeatureSpec


def slot_of_week(history: tuple[int, ...]) -> Column:
    """1-based slot of ``week`` in the ordered history (0 when absent)."""
    return F.array_position(F.array(*[F.lit(int(w)) for w in history]), F.col("week")).cast("int")


def pad_top(values: Column, k: int) -> Column:
    """Sort descending, keep the first k and pad with zeros to length k."""
    zeros = F.array_repeat(F.lit(0).cast("long"), k)
    return F.slice(F.concat(F.sort_array(values, asc=False), zeros), 1, k)


def history_items(lines: DataFrame, item_col: str, history: tuple[int, ...]) -> DataFrame:
    """Per (week, client, item) stats of the history weeks, with the week's slot."""
    hist = lines.where(F.col("week").isin(list(history)))
    return basket_item_stats(hist, item_col).withColumn("slot", slot_of_week(history))


def placed_scores(keys: DataFrame, history: DataFrame, weights: DataFrame, item_col: str, n_slots: int) -> DataFrame:
    """Every item that a key's client had in the history, with its demand per slot and its weight.

    ``keys`` are distinct (client_id, item_col); ``history`` is a ``client_history``;
    ``weights`` are (item_id, related_id, weight). Returns (client_id, item_col, share, related_id,
    demand_1.., weight): a demand is null in slots without the item, the weight where j is not
    related to the key's item. All slots share a row, so an item that a client has week after
    week meets the affinity edges once.

    The rows meet the edges where their key's item is, so all rows of a key are in one task, and grouping
    them by client, item and ``share`` moves none again. An item that very many clients want is dealt to several
    tasks by client: ``share`` is a client's part of it, and each part has all edges of the item.
    """
    wanted = keys.groupBy(item_col).agg(F.ceil(F.count(F.lit(1)) / skew.SHARED_KEYS).cast("int").alias("shares")).where(F.col("shares") > 1)
    wanted = F.broadcast(wanted)  # few rows: one for so many keys at most
    share = F.coalesce(F.pmod(F.xxhash64("client_id"), F.col("shares")).cast("int"), F.lit(0))
    keys = keys.join(wanted, item_col, "left").select("client_id", item_col, share.alias("share"))
    basket = history.select("client_id", F.col("item").alias("related_id"), *[f"demand_{s}" for s in range(1, n_slots + 1)])
    joined = skew.split_heavy_join(keys, basket, ["client_id"], item_col)
    edges = weights.select(F.col("item_id").alias(item_col), "related_id", "weight").dropna().join(wanted, item_col, "left")
    edges = edges.withColumn("share", F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1))).drop("shares")
    place = [item_col, "share"]
    # A join would deal its rows by related_id too. So edges and rows are put into one table, in which an edge has no client.
    rows = joined.unionByName(edges, allowMissingColumns=True).repartition(*place)
    weight = F.max("weight").over(Window.partitionBy(*place, "related_id"))
    return rows.withColumn("weight", weight).where(F.col("client_id").isNotNull())


def related_scores(keys: DataFrame, items: DataFrame, weights: DataFrame, item_col: str, n_slots: int) -> DataFrame:
    """The rows of ``placed_scores`` without their share. ``items`` may also be history stats with a slot."""
    if "slot" in items.columns:
        demands = [F.max(F.when(F.col("slot") == s, F.col("demand"))).alias(f"demand_{s}") for s in range(1, n_slots + 1)]
        items = items.groupBy("client_id", "item").agg(*demands)
    return placed_scores(keys, items, weights, item_col, n_slots).drop("share")


def score_in_slot(slot: int) -> Column:
    """The related score in ``slot`` of a row of ``related_scores``; null without demand or weight."""
    return (F.col("weight") * F.col(f"demand_{slot}")).cast("long")


def item_feature_block(keys: DataFrame, history: DataFrame, weights: DataFrame, item_col: str,
                       name: str, n_slots: int, k: int) -> DataFrame:
    """Lag and top-k related scores of every slot for each (client_id, item) key.

    Columns: client_id, item_col, then per slot ``h<s>_<name>`` and ``h<s>_rel_<name>_1..k``.
    Keys with no history get no row here; the caller's left join turns them into zeros.
    """
    is_self = F.col("related_id") == F.col(item_col)
    scored = placed_scores(keys, history, weights, item_col, n_slots).where(F.col("weight").isNotNull() | is_self)
    gather = F.max if k == 1 else F.collect_list  # the largest score alone needs no list
    aggs = []
    for s in range(1, n_slots + 1):
        aggs.append(F.max(F.when(is_self, F.col(f"demand_{s}"))).alias(f"h{s}_{name}"))
        aggs.append(gather(score_in_slot(s)).alias(f"_top{s}"))
    grouped = scored.groupBy("client_id", item_col, "share").agg(*aggs)
    cols = [F.col("client_id"), F.col(item_col)]
    for s in range(1, n_slots + 1):
        cols.append(F.col(f"h{s}_{name}"))
        if k == 1:
            cols.append(F.coalesce(f"_top{s}", F.lit(0)).alias(f"h{s}_rel_{name}_1"))
        else:
            top = pad_top(F.col(f"_top{s}"), k)
            cols += [F.element_at(top, i).alias(f"h{s}_rel_{name}_{i}") for i in range(1, k + 1)]
    return grouped.select(*cols)


@dataclass(frozen=True)
class WeeklyTables:
    """Stored weekly aggregates of both item kinds, which every history window that holds a week adds up.

    ``popularity`` has (kind, week, item_id, popularity), ``pair_counts`` (kind, week, item_a, item_b, clients).
    """

    popularity: DataFrame
    pair_counts: DataFrame

    def affinity(self, kind: str, weeks: tuple[int, ...]) -> DataFrame:
        return symmetric_weights(self._of(self.pair_counts, kind, weeks), "clients")

    def popularity_window(self, kind: str, weeks: tuple[int, ...]) -> DataFrame:
        return (self._of(self.popularity, kind, weeks).groupBy(F.col("item_id").alias(ITEM_KINDS[kind]))
                .agg(F.sum("popularity").alias("popularity")))

    @staticmethod
    def _of(table: DataFrame, kind: str, weeks: tuple[int, ...]) -> DataFrame:
        return table.where((F.col("kind") == kind) & F.col("week").isin(list(weeks)))


def feature_table(lines: DataFrame, targets: DataFrame, spec: FeatureSpec,
                  carry: list[str], weekly: WeeklyTables | None = None) -> DataFrame:
    """Features for each target row: ``carry`` columns, then the spec's feature columns.

    ``lines``: distinct delivery lines with demand read as a number (any weeks; only the
    history weeks are read). ``targets``: rows with client_id, product_id, depot_id and the
    ``carry`` columns; each target row yields exactly one output row. With ``weekly``, affinity
    and popularity are summed from those stored tables instead of being counted from the lines.
    """
    history = spec.history
    prod_items, dep_items = (client_history(lines, col, history) for col in ("product_id", "depot_id"))
    if weekly is None:
        prod_weights, dep_weights = (affinity_from_history(items, spec.n_slots) for items in (prod_items, dep_items))
        prod_pop, dep_pop = (popularity_window(lines, col, history) for col in ("product_id", "depot_id"))
    else:
        prod_weights, dep_weights = (weekly.affinity(kind, history) for kind in ("product", "depot"))
        prod_pop, dep_pop = (weekly.popularity_window(kind, history) for kind in ("product", "depot"))

    prod_keys = targets.select("client_id", "product_id").distinct()
    dep_keys = targets.select("client_id", "depot_id").distinct()
    prod_block = item_feature_block(prod_keys, prod_items, prod_weights, "product_id", "product",
                                    spec.n_slots, spec.rel_products)
    dep_block = item_feature_block(dep_keys, dep_items, dep_weights, "depot_id", "depot",
                                   spec.n_slots, spec.rel_depots)
    prod_pop = prod_pop.withColumnRenamed("popularity", "product_popularity")
    dep_pop = dep_pop.withColumnRenamed("popularity", "depot_popularity")

    # The depots' features are fewer, so they are joined first and carried through the products' shuffle.
    out = (targets
           .join(dep_block, ["client_id", "depot_id"], "left")
           .join(prod_block, ["client_id", "product_id"], "left")
           .join(prod_pop, "product_id", "left")
           .join(dep_pop, "depot_id", "left"))
    features = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in spec.columns]
    return out.select(*[F.col(c) for c in carry], *features)


def demand_lags(lines: DataFrame, targets: DataFrame, item_col: str, history: tuple[int, ...],
                key: str = "line_id") -> DataFrame:
    """Per target row: the client's demand for the row's item in each history slot, else 0."""
    items = history_items(lines, item_col, history)
    own = items.select("client_id", F.col("item").alias(item_col), "slot", "demand")
    keys = targets.select("client_id", item_col).distinct()
    pivot = (keys.join(own, ["client_id", item_col])
             .groupBy("client_id", item_col)
             .agg(*[F.max(F.when(F.col("slot") == s, F.col("demand"))).alias(f"lag_{s}")
                    for s in range(1, len(history) + 1)]))
    out = targets.join(pivot, ["client_id", item_col], "left")
    return out.select(key, *[F.coalesce(F.col(f"lag_{s}"), F.lit(0)).cast("long").alias(f"lag_{s}")
                             for s in range(1, len(history) + 1)])


def related_score_rows(lines: DataFrame, targets: DataFrame, item_col: str,
                       history: tuple[int, ...], key: str = "line_id") -> DataFrame:
    """Every (target, slot, related item) score: W(i, j) * D(w, c, j), zero scores kept."""
    items = client_history(lines, item_col, history)
    weights = affinity_from_history(items, len(history))
    keys = targets.select("client_id", item_col).distinct()
    related = related_scores(keys, items, weights, item_col, len(history)).where(F.col("weight").isNotNull())
    # Scores of all slots are wider than the demands and the weight that they are made of, so they are made after the last shuffle.
    slots = F.array(*[F.struct(F.lit(s).alias("slot"), score_in_slot(s).alias("score")) for s in range(1, len(history) + 1)])
    return (targets.select(key, "client_id", item_col)
            .join(related, ["client_id", item_col])
            .select(key, "related_id", F.inline(slots))
            .where(F.col("score").isNotNull())
            .select(key, "slot", "related_id", "score"))


def top_related(lines: DataFrame, targets: DataFrame, item_col: str, history: tuple[int, ...],
                k: int, key: str = "line_id") -> DataFrame:
    """Per target row and slot: the k largest related scores, descending, zero-padded."""
    items = client_history(lines, item_col, history)
    weights = affinity_from_history(items, len(history))
    keys = targets.select("client_id", item_col).distinct()
    scored = placed_scores(keys, items, weights, item_col, len(history)).where(F.col("weight").isNotNull())
    slots = range(1, len(history) + 1)
    tops = scored.groupBy("client_id", item_col, "share").agg(*[F.collect_list(score_in_slot(s)).alias(f"_top{s}") for s in slots])
    tops = tops.select("client_id", item_col, *[pad_top(F.col(f"_top{s}"), k).alias(f"_top{s}") for s in slots])
    none = F.array_repeat(F.lit(0).cast("long"), k)
    by_slot = F.array(*[F.struct(F.lit(s).alias("slot"), F.coalesce(f"_top{s}", none).alias("scores")) for s in slots])
    return (targets.select(key, "client_id", item_col).join(tops, ["client_id", item_col], "left")
            .select(key, F.inline(by_slot)))
