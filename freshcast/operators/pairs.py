"""Client baskets, basket item pairs, weekly co-occurrence counts and the affinity graph.

Co-occurrence C(w, a, b) for a != b is the number of clients with lines for both a and b in week
w; C(w, a, a) is the number of clients with two or more lines for a. Demand plays no part, so
zero- and null-demand lines count.

Pairs are built from each basket's *distinct* items, never from raw lines, so a client with many
lines of one item contributes one pair row, and the pair fan-out of a basket is bounded by the
number of distinct items in it, not by its line count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshcast.operators import skew
from freshcast.operators.demand import ITEM_KINDS
from freshcast.schema import BASKET_FIELDS

#: Weeks whose bits fit a long.
WEEK_BITS = 60


def client_baskets(lines: DataFrame) -> DataFrame:
    """One row per (week, client_id) with its lines as a sorted array of structs.

    ``lines`` are distinct lines (copies removed). Elements keep every stored field, nulls
    included, and are sorted ascending by their fields in order, nulls first, so that the
    basket does not depend on arrival order.
    """
    element = F.struct(*[F.col(c) for c in BASKET_FIELDS])
    return (lines.groupBy("week", "client_id")
            .agg(F.sort_array(F.collect_list(element)).alias("lines")))


def client_item_lists(lines: DataFrame, item_col: str) -> DataFrame:
    """Per (week, client_id): the client's (item, demand) entries, one per line, sorted.

    The list form of a basket restricted to one item kind, for consumers that want it nested;
    the aggregates in this module work on ``basket_item_stats`` instead.
    """
    entry = F.struct(F.col(item_col).alias("item_id"), F.col("demand"))
    return lines.groupBy("week", "client_id").agg(F.sort_array(F.collect_list(entry)).alias("items"))


def basket_item_stats(lines: DataFrame, item_col: str) -> DataFrame:
    """Per (week, client, item): number of distinct lines and summed demand.

    This one aggregate feeds both the pair generator (line counts) and the demand lags and
    related scores (demand), so the lines are grouped once per item kind. Without a demand
    column only the line counts are produced.
    """
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    if "demand" in lines.columns:
        aggs.append(F.sum("demand").cast("long").alias("demand"))
    return lines.groupBy("week", "client_id", F.col(item_col).alias("item")).agg(*aggs)


def _each_with_basket(items: DataFrame, keys: list[str], entry: Column, basket: Column) -> DataFrame:
    """(keys..., place, first, basket): every entry of a basket beside the whole ``basket``, in order of items.

    The items of a basket are gathered once. A basket with very many distinct items is dealt to several tasks.
    """
    baskets = items.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    parts = F.ceil(F.size("entries") / max(int(skew.HEAVY_ROWS), 1)).cast("int")
    dealt = (baskets.select(*keys, "entries", parts.alias("parts"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).repartition(*keys, "part"))
    return (dealt.select(*keys, "parts", "part", basket.alias("basket"), F.posexplode("entries").alias("place", "first"))
            .where(F.col("place") % F.col("parts") == F.col("part")))


def _partners(repeated: Column) -> Column:
    """The part of a basket that an entry is paired with: what follows it, and itself if ``repeated``."""
    # Places count from 0, slices from 1.
    return F.slice("basket", F.col("place") + F.when(repeated, 1).otherwise(2), F.size("basket"))


def pairs_from_items(items: DataFrame, keys: Iterable[str] = ("week", "client_id")) -> DataFrame:
    """Pair rows (keys..., item_a, item_b) from distinct basket items.

    A basket yields one row per pair of distinct items a < b, and one (a, a) row for each item
    it holds two or more lines of.
    """
    keys = list(keys)
    entry = F.struct("item", (F.col("n_lines") >= 2).alias("repeated"))
    firsts = _each_with_basket(items, keys, entry, F.col("entries")["item"])
    pairs = firsts.select(*keys, F.col("first")["item"].alias("item_a"), F.explode(_partners(F.col("first")["repeated"])).alias("item_b"))
    return pairs.where(F.col("item_a").isNotNull() | F.col("item_b").isNull())


def basket_pairs(lines: DataFrame) -> DataFrame:
    """Pair rows of products and depots alike: (kind, week, client_id, item_a, item_b).

    Each line is emitted once per item kind, so one aggregate and one pairing, keyed by kind
    as well, serve both kinds.
    """
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(col).alias("item"))
                      for kind, col in ITEM_KINDS.items()])
    items = (lines.select("week", "client_id", F.inline(kinds))
             .groupBy("kind", "week", "client_id", "item").agg(F.count(F.lit(1)).alias("n_lines")))
    return pairs_from_items(items, ["kind", "week", "client_id"]).select(
        "kind", "week", "client_id", "item_a", "item_b")


def pair_counts(pairs: DataFrame, keys: Iterable[str] = ("kind", "week")) -> DataFrame:
    """Clients per pair: group pair rows and count (a map-side partial count runs first)."""
    return (pairs.groupBy(*keys, "item_a", "item_b")
            .agg(F.count(F.lit(1)).alias("clients")))


def weekly_pair_counts(lines: DataFrame) -> DataFrame:
    """(kind, week, item_a <= item_b, clients) for products and depots."""
    return pair_counts(basket_pairs(lines))


def symmetric_weights(pairs: DataFrame, count_col: str | None = None,
                      keys: Iterable[str] = ()) -> DataFrame:
    """Sum pair counts into a symmetric edge table (keys..., item_id, related_id, weight).

    Each input row (a, b, n) adds n to (a, b) and n to (b, a); a self-pair (a, a) therefore adds
    2n, and rows stored as both a#b and b#a each add. With ``count_col`` None every row counts 1.
    Edges with a total of 0 are dropped.
    """
    keys = list(keys)
    n = F.lit(1).cast("long") if count_col is None else F.col(count_col).cast("long")
    a, b = F.col("item_a"), F.col("item_b")
    # Both directions weigh the same, so a pair is added up once, smaller item first, and then turned round.
    ordered = a.isNull() | (a <= b)
    sums = (pairs.select(*keys, F.when(ordered, a).otherwise(b).alias("low"), F.when(ordered, b).otherwise(a).alias("high"), n.alias("n"))
            .groupBy(*keys, "low", "high").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") > 0))
    low, high = F.col("low"), F.col("high")
    edge = lambda item, related, weight: F.struct(item.alias("item_id"), related.alias("related_id"), weight.alias("weight"))
    edges = F.when(low.eqNullSafe(high), F.array(edge(low, high, F.col("n") * 2))).otherwise(
        F.array(edge(low, high, F.col("n")), edge(high, low, F.col("n"))))
    return sums.select(*keys, F.inline(edges))


def affinity_from_items(items: DataFrame) -> DataFrame:
    """Affinity over all weeks present in ``items`` (already limited to the history weeks)."""
    return symmetric_weights(pairs_from_items(items))


def client_history(lines: DataFrame, item_col: str, history: Sequence[int]) -> DataFrame:
    """Per (client, item): summed demand and number of lines in each history week, as demand_1, lines_1 and so on.

    A demand is null in weeks without the item.
    """
    aggs = []
    for slot, week in enumerate(history, 1):
        then = F.col("week") == int(week)
        aggs += [F.sum(F.when(then, F.col("demand"))).cast("long").alias(f"demand_{slot}"), F.count(F.when(then, True)).alias(f"lines_{slot}")]
    sold = lines.where(F.col("week").isin([int(w) for w in history])).select("week", "client_id", F.col(item_col).alias("item"), "demand")
    # Lines are narrower than sums of many weeks, which would hardly be fewer before the shuffle.
    return sold.repartition("client_id", "item").groupBy("client_id", "item").agg(*aggs)


def affinity_from_history(history: DataFrame, n_slots: int) -> DataFrame:
    """The affinity of ``client_history`` rows over all their weeks, the same as ``affinity_from_items`` gives.

    A client's items are paired once for all weeks: each item has a bit for every week it was bought in, and a
    pair counts in the weeks whose bits both items have.
    """
    parts = [_pairs_in_slots(history, range(first, min(first + WEEK_BITS, n_slots + 1))) for first in range(1, n_slots + 1, WEEK_BITS)]
    return symmetric_weights(reduce(DataFrame.unionByName, parts), "clients")


def _pairs_in_slots(history: DataFrame, slots: Sequence[int]) -> DataFrame:
    """(item_a, item_b, clients) rows of every client's pairs; ``clients`` is the number of weeks in which the client had both."""
    def weeks_with(least: int) -> Column:
        return reduce(Column.__add__, [F.when(F.col(f"lines_{slot}") >= least, F.lit(1 << bit)).otherwise(0).cast("long") for bit, slot in enumerate(slots)])

    items = history.select("client_id", "item", weeks_with(1).alias("weeks"), weeks_with(2).alias("repeated")).where(F.col("weeks") > 0)
    firsts = _each_with_basket(items, ["client_id"], F.struct("item", "weeks", "repeated"), F.transform("entries", lambda e: F.struct(e["item"], e["weeks"])))
    first, other = F.col("first"), F.col("other")
    both = F.when(first["item"].eqNullSafe(other["item"]), first["repeated"]).otherwise(first["weeks"].bitwiseAND(other["weeks"]))
    pairs = firsts.select("first", F.explode(_partners(first["repeated"] > 0)).alias("other")).select(
        first["item"].alias("item_a"), other["item"].alias("item_b"), F.bit_count(both).alias("clients"))
    return pairs.where((F.col("clients") > 0) & (F.col("item_a").isNotNull() | F.col("item_b").isNull()))


def affinity(lines: DataFrame, item_col: str, weeks: Iterable[int]) -> DataFrame:
    """Symmetric affinity W(item_id, related_id) summed over the history weeks.

    W(a, b) = sum over the weeks of C(w, a, b), doubled on the diagonal. Both directions appear.
    """
    weeks = [int(w) for w in weeks]
    hist = lines.where(F.col("week").isin(weeks))
    return affinity_from_items(basket_item_stats(hist, item_col))
