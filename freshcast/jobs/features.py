"""Jobs that build lag features, related-item scores and the labelled and scoring tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshcast.operators import features as feature_ops
from freshcast.operators.lines import demand_lines
from freshcast.session import new_run_dir
from freshcast.sources import sinks, tables
from freshcast.spec import NEXT_WEEK, SCORING, TWO_WEEKS, FeatureSpec


def target_lines(lines: DataFrame, target_weeks: Sequence[int]) -> DataFrame:
    """Distinct lines of the target week(s): the rows a labelled table describes."""
    return lines.where(F.col("week").isin([int(w) for w in target_weeks]))


def _lines_for(spark: SparkSession, tables_dir: str, spec: FeatureSpec, with_targets: bool = True) -> DataFrame:
    """Distinct lines of the weeks the spec reads, de-duplicated once and staged by week."""
    weeks = list(spec.history) + (list(spec.targets) if with_targets else [])
    lines = demand_lines(tables.deliveries(spark, tables_dir), weeks=weeks, extra=("line_id",))
    return sinks.stage(spark, lines, new_run_dir(spark, "demand_lines"))


def labelled_table(lines: DataFrame, spec: FeatureSpec) -> DataFrame:
    """line_id, the spec's features and the label for every target-week line."""
    targets = target_lines(lines, spec.targets).select(
        "line_id", "client_id", "product_id", "depot_id", F.col("demand").alias("label"))
    table = feature_ops.feature_table(lines, targets, spec, carry=["line_id", "label"])
    return table.select("line_id", *spec.columns, F.col("label").cast("long").alias("demand"))


def labelled_tables(lines: DataFrame, history, targets) -> dict[int, DataFrame]:
    """Labelled tables of several target weeks that share one history, built in one pass.

    The history's item statistics, affinity and popularity are computed once for all targets;
    the result is stored once and split by target week.
    """
    spec = FeatureSpec(history=tuple(history), targets=tuple(targets))
    rows = target_lines(lines, spec.targets).select(
        "line_id", "week", "client_id", "product_id", "depot_id", F.col("demand").alias("label"))
    table = feature_ops.feature_table(lines, rows, spec, carry=["line_id", "week", "label"])
    table = table.select("line_id", F.col("week").alias("target_week"), *spec.columns,
                         F.col("label").cast("long").alias("demand"))
    spark = lines.sparkSession
    stored = sinks.stage(spark, table, new_run_dir(spark, "labelled_tables"), by=("target_week",))
    return {int(w): stored.where(F.col("target_week") == int(w)).drop("target_week") for w in spec.targets}


def training_tables(spark: SparkSession, tables_dir: str) -> dict[int, DataFrame]:
    """The next-week (target 8) and two-weeks (target 9) tables from one shared history pass."""
    spec = FeatureSpec(history=NEXT_WEEK.history, targets=NEXT_WEEK.targets + TWO_WEEKS.targets)
    return labelled_tables(_lines_for(spark, tables_dir, spec), spec.history, spec.targets)


def training_table_for_weeks(spark: SparkSession, tables_dir: str,
                             history: Sequence[int] = (4, 6, 8), target: int = 9) -> DataFrame:
    """Labelled feature table for any ordered history (gaps allowed) and a later target week."""
    spec = FeatureSpec(history=tuple(history), targets=(int(target),))
    return labelled_table(_lines_for(spark, tables_dir, spec), spec)


def training_table_next_week(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled 32-feature table: history weeks 3 to 7, target week 8 (stored; a rerun replaces it)."""
    table = labelled_table(_lines_for(spark, tables_dir, NEXT_WEEK), NEXT_WEEK)
    return sinks.replace_table(table, out_dir or new_run_dir(spark, "training_next_week"))


def training_table_two_weeks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled 32-feature table: history weeks 3 to 7, target week 9 (stored; a rerun replaces it)."""
    table = labelled_table(_lines_for(spark, tables_dir, TWO_WEEKS), TWO_WEEKS)
    return sinks.replace_table(table, out_dir or new_run_dir(spark, "training_two_weeks"))


def scoring_features(lines: DataFrame, requests: DataFrame, spec: FeatureSpec = SCORING,
                     weekly: feature_ops.WeeklyTables | None = None) -> DataFrame:
    """id, week and the spec's features for every forecast request of the spec's target weeks."""
    targets = requests.where(F.col("week").isin(list(spec.targets))).select(
        "id", "week", "client_id", "product_id", "depot_id")
    return feature_ops.feature_table(lines, targets, spec, carry=["id", "week"], weekly=weekly)


def scoring_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unlabelled 32-feature rows for the week 10 and 11 requests from history weeks 5 to 9 (stored; a rerun replaces them)."""
    lines = _lines_for(spark, tables_dir, SCORING, with_targets=False)
    table = scoring_features(lines, tables.forecast_requests(spark, tables_dir))
    return sinks.replace_table(table, out_dir or new_run_dir(spark, "scoring_table"))


def _week8_targets(lines: DataFrame, spec: FeatureSpec) -> DataFrame:
    return target_lines(lines, spec.targets).select("line_id", "client_id", "product_id", "depot_id")


def product_demand_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week-8 line: the client's demand for its product in weeks 3 to 7 (lag_1..lag_5)."""
    lines = _lines_for(spark, tables_dir, NEXT_WEEK)
    return feature_ops.demand_lags(lines, _week8_targets(lines, NEXT_WEEK), "product_id", NEXT_WEEK.history)


def depot_demand_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week-8 line: the client's demand at its depot in weeks 3 to 7 (lag_1..lag_5)."""
    lines = _lines_for(spark, tables_dir, NEXT_WEEK)
    return feature_ops.demand_lags(lines, _week8_targets(lines, NEXT_WEEK), "depot_id", NEXT_WEEK.history)


def related_product_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every related-product score of each week-8 line and history slot."""
    lines = _lines_for(spark, tables_dir, NEXT_WEEK)
    return feature_ops.related_score_rows(lines, _week8_targets(lines, NEXT_WEEK), "product_id",
                                          NEXT_WEEK.history)


def related_depot_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every related-depot score of each week-8 line and history slot."""
    lines = _lines_for(spark, tables_dir, NEXT_WEEK)
    return feature_ops.related_score_rows(lines, _week8_targets(lines, NEXT_WEEK), "depot_id",
                                          NEXT_WEEK.history)


def top_related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 largest related-product scores per week-8 line and slot, zero-padded."""
    lines = _lines_for(spark, tables_dir, NEXT_WEEK)
    return feature_ops.top_related(lines, _week8_targets(lines, NEXT_WEEK), "product_id",
                                   NEXT_WEEK.history, NEXT_WEEK.rel_products)


def top_related_depots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest related-depot score per week-8 line and slot, zero-padded."""
    lines = _lines_for(spark, tables_dir, NEXT_WEEK)
    return feature_ops.top_related(lines, _week8_targets(lines, NEXT_WEEK), "depot_id",
                                   NEXT_WEEK.history, NEXT_WEEK.rel_depots)
