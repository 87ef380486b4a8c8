"""Mine frequent itemsets and association rules from death records, including rules that predict road user type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    size,
    struct,
    substring_index,
    transform,
    try_divide,
)

from crashmart.functions.text import format_itemset
from crashmart.operators import itemsets, rules
from crashmart.operators.baskets import (
    basket_items,
    count_distinct_baskets,
    build_item_vocabulary,
    with_one_hot,
)
from crashmart.operators.frames import literal_value
from crashmart.operators.rules import METRICS, SIDES
from crashmart.operators.sizing import SizedFrame, materialize
from crashmart.sources.store import open_output
from crashmart.warehouse.model import DIMENSIONS, FACT_PERSON
from crashmart.warehouse.star import Star, StarOrPath, open_star, open_stored_star

# Columns included in every basket, followed by the options that each add one more column.
COMMON_FEATURES = (
    "gender",
    "age_group",
    "road_type",
    "time_of_day",
    "crash_type",
    "day_type",
    "road_user",
    "state",
)
SPEED_OPTIONS = {"limit": "speed_limit", "category": "speed_category"}
HOLIDAY_OPTIONS = {"easter": "easter_period", "christmas": "christmas_period"}
VEHICLE_OPTIONS = {
    "bus": "bus_involvement",
    "heavy": "heavy_rigid_truck_involvement",
    "articulated": "articulated_truck_involvement",
}

MIN_SUPPORT = 0.02
TOP_RULES = "mine_top_rules"


@dataclass(frozen=True)
class FeatureSet:
    """The speed, holiday and vehicle columns to include in a basket. An unknown option adds no column."""

    speed: str = "limit"
    holiday: str = "easter"
    vehicle: str = "bus"

    @property
    def name(self) -> str:
        return f"{self.speed}_{self.holiday}_{self.vehicle}"

    @property
    def columns(self) -> list[str]:
        optional_columns = (
            SPEED_OPTIONS.get(self.speed),
            HOLIDAY_OPTIONS.get(self.holiday),
            VEHICLE_OPTIONS.get(self.vehicle),
        )
        return [*COMMON_FEATURES, *filter(None, optional_columns)]


@dataclass(frozen=True)
class RuleConstraints:
    """The required consequent prefix and the inclusive minimum thresholds for a rule."""

    target: str = "road_user="
    min_support: float = MIN_SUPPORT
    min_confidence: float = 0.60
    min_lift: float = 1.0


FEATURE_SETS = tuple(
    FeatureSet(*options)
    for options in product(SPEED_OPTIONS, HOLIDAY_OPTIONS, VEHICLE_OPTIONS)
)


def mining_baskets(
    spark: SparkSession, source: StarOrPath, features: FeatureSet = FeatureSet()
) -> DataFrame:
    """Return a sorted basket of ``column=value`` items for each death that matches all dimensions."""
    deaths = open_star(spark, source).fully_matched_people(
        FACT_PERSON.key, *features.columns
    )
    return deaths.select(
        FACT_PERSON.key, basket_items(deaths, features.columns).alias("items")
    )


def mining_one_hot(
    spark: SparkSession,
    source: StarOrPath,
    output: str | None = None,
    features: FeatureSet = FeatureSet(),
) -> DataFrame:
    """One-hot encode the baskets as a boolean matrix. The ``vocabulary`` output table maps items to positions."""
    deaths = materialize(
        open_star(spark, source).fully_matched_people(
            FACT_PERSON.key, *features.columns
        )
    ).frame
    store = open_output(spark, output, "one-hot")
    with store.change() as transaction:
        transaction.write("vocabulary", build_item_vocabulary(deaths, features.columns))
    return with_one_hot(deaths, features.columns, store.sized("vocabulary")).select(
        FACT_PERSON.key,
        "flags",
        expr(
            " + ".join(f"int({column} IS NOT NULL)" for column in features.columns)
        ).alias("item_count"),
    )


def frequent_itemsets(
    spark: SparkSession,
    source: StarOrPath,
    features: FeatureSet = FeatureSet(),
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Return every itemset that occurs in at least ``min_support`` of the deaths."""
    return _format_itemset_output(
        _mine_frequent_itemsets(open_star(spark, source), features, min_support).frame
    )


def maximal_itemsets(
    spark: SparkSession,
    source: StarOrPath,
    features: FeatureSet = FeatureSet(),
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Return the frequent itemsets that have no frequent proper superset."""
    return _format_itemset_output(
        itemsets.maximal_itemsets(
            _mine_frequent_itemsets(
                open_star(spark, source), features, min_support
            ).frame
        )
    )


def association_rules(
    spark: SparkSession,
    source: StarOrPath,
    features: FeatureSet = FeatureSet(),
    min_support: float = MIN_SUPPORT,
    min_lift: float = 1.0,
) -> DataFrame:
    """Return all rules from the frequent itemsets that meet ``min_lift``. Both sides may contain multiple items."""
    frequent = _mine_frequent_itemsets(open_star(spark, source), features, min_support)
    return rules.generate_rules(frequent, min_lift).select(*SIDES, *METRICS)


def target_rules(
    spark: SparkSession,
    source: StarOrPath,
    features: FeatureSet = FeatureSet(),
    bounds: RuleConstraints = RuleConstraints(),
    top_k: int = 10,
) -> DataFrame:
    """Return the ``top_k`` rules that predict the type of road user killed, ranked by lift and then confidence."""
    candidates = _mine_candidate_rules(open_star(spark, source), [features], bounds)
    return rules.strongest(candidates, top_k).select("rule_rank", *SIDES, *METRICS)


def non_redundant_rules(
    spark: SparkSession,
    source: StarOrPath,
    features: FeatureSet = FeatureSet(),
    bounds: RuleConstraints = RuleConstraints(),
) -> DataFrame:
    """Return the road-user rules, pruning those whose extra antecedent items do not improve confidence."""
    candidates = _mine_candidate_rules(open_star(spark, source), [features], bounds)
    return rules.drop_redundant_rules(candidates).select(
        *SIDES, size("antecedent").alias("condition_count"), *METRICS
    )


def rules_by_state(
    spark: SparkSession,
    source: StarOrPath,
    features: FeatureSet = FeatureSet(),
    bounds: RuleConstraints = RuleConstraints(),
    top_k: int = 10,
) -> DataFrame:
    """Return each state's top road-user rules, with metrics computed per state. All states are mined at once."""
    weighted_baskets = basket_profiles(
        open_star(spark, source), features.columns
    ).filter("state IS NOT NULL")
    columns = [column for column in features.columns if column != "state"]
    ranked = rules.strongest(
        candidate_rules(weighted_baskets, [columns], bounds, ["state"]),
        top_k,
        ["state"],
    )
    return ranked.select(
        "state", "rule_rank", *SIDES, col("total").alias("state_baskets"), *METRICS
    )


def rule_drift_by_year(
    spark: SparkSession,
    source: StarOrPath,
    features: FeatureSet = FeatureSet(),
    bounds: RuleConstraints = RuleConstraints(),
    top_k: int = 10,
) -> DataFrame:
    """Evaluate the top rules against each year's deaths to measure drift over time."""
    yearly_baskets = materialize(
        basket_profiles(open_star(spark, source), ["year", *features.columns])
    )
    overall_baskets = yearly_baskets.frame.groupBy(*features.columns).agg(
        F.sum("basket_count").alias("basket_count")
    )
    ranked = rules.strongest(
        candidate_rules(overall_baskets, [features.columns], bounds), top_k
    )
    # The collected array holds at most top_k rules.
    rules_array = ranked.agg(
        collect_list(struct("antecedent", "consequent", *SIDES))
    ).scalar()
    baskets_with_year = yearly_baskets.spread().filter("year IS NOT NULL")
    baskets = baskets_with_year.withColumns(
        {
            "items": basket_items(baskets_with_year, features.columns),
            "rules": rules_array,
        }
    )
    basket_rule_pairs = baskets.select(
        "year", "basket_count", "items", inline("rules")
    ).withColumns(
        {
            "applies": rules.contains_all("items", "antecedent"),
            "holds": rules.contains_all("items", "consequent"),
        }
    )
    counts = basket_rule_pairs.groupBy(*SIDES, "year").agg(
        expr("sum(basket_count) AS year_baskets"),
        expr("sum(IF(applies, basket_count, 0)) AS antecedent_baskets"),
        expr("sum(IF(applies AND holds, basket_count, 0)) AS rule_baskets"),
        expr("sum(IF(holds, basket_count, 0)) AS consequent_baskets"),
    )
    confidence = try_divide("rule_baskets", "antecedent_baskets")
    lift = try_divide(confidence, expr("consequent_baskets / year_baskets"))
    metrics = {
        "support": expr("rule_baskets / year_baskets"),
        "confidence": confidence,
        "lift": lift,
    }
    return counts.withColumns(metrics).drop("consequent_baskets")


def rule_sweep(
    spark: SparkSession,
    source: StarOrPath,
    bounds: RuleConstraints = RuleConstraints(),
    top_k: int = 50,
) -> DataFrame:
    """Return the top road-user rules for each of the twelve feature sets, tagged with the feature set name."""
    feature_set_map = literal_value(
        {features.name: features.columns for features in FEATURE_SETS},
        "map<string, array<string>>",
    )
    rule_columns = transform(
        concat("antecedent", "consequent"), lambda item: substring_index(item, "=", 1)
    )
    candidates = _mine_candidate_rules(
        open_star(spark, source), FEATURE_SETS, bounds
    ).withColumn("used", rule_columns)
    tagged = candidates.select("*", explode(feature_set_map).alias("combo", "offered"))
    matching_rules = tagged.filter(rules.contains_all("offered", "used"))
    return rules.strongest(matching_rules, top_k, ["combo"]).select(
        "combo", "rule_rank", *SIDES, *METRICS
    )


def mine_top_rules(
    spark: SparkSession,
    source: StarOrPath,
    output: str | None = None,
    bounds: RuleConstraints = RuleConstraints(),
    top_k: int = 50,
) -> DataFrame:
    """Mine an exported star schema across all twelve feature sets, and write the top rules as CSV in rank order.

    Raw inputs are exported first. A rule in the overall top k is also in the top k of its own feature set,
    so no per-set limit is needed. Metrics are rounded to three decimals after ranking.
    """
    star = open_stored_star(spark, source, [*DIMENSIONS, FACT_PERSON], "csv")
    ranked = top_rules(star, bounds, top_k)
    with open_output(spark, output, "rules").change() as transaction:
        transaction.write(TOP_RULES, ranked.drop("rule_rank"), "csv")
    return ranked


def top_rules(
    star: Star, bounds: RuleConstraints = RuleConstraints(), top_k: int = 50
) -> DataFrame:
    """Return the ``top_k`` rules across all feature sets, as a single partition sorted by rank."""
    ranked = rules.with_rounded_metrics(
        rules.strongest(_mine_candidate_rules(star, FEATURE_SETS, bounds), top_k), 3
    )
    return (
        materialize(ranked.select("rule_rank", *SIDES, *METRICS))
        .frame.coalesce(1)
        .sortWithinPartitions("rule_rank")
    )


def basket_profiles(star: Star, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns`` and its ``basket_count``, for deaths matching all dimensions."""
    return count_distinct_baskets(star.fully_matched_people(*columns))


def candidate_rules(
    weighted_baskets: DataFrame,
    column_sets: Sequence[Sequence[str]],
    bounds: RuleConstraints,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Mine all rules that satisfy ``bounds`` from the output of :func:`basket_profiles`."""
    frequent = itemsets.frequent_itemsets(
        weighted_baskets, column_sets, bounds.min_support, group_by
    )
    return rules.rules_for_target(
        frequent, bounds.target, bounds.min_confidence, bounds.min_lift, group_by
    )


def _mine_frequent_itemsets(
    star: Star, features: FeatureSet, min_support: float
) -> SizedFrame:
    return itemsets.frequent_itemsets(
        basket_profiles(star, features.columns), [features.columns], min_support
    )


def _mine_candidate_rules(
    star: Star, feature_sets: Sequence[FeatureSet], bounds: RuleConstraints
) -> DataFrame:
    """Mine all feature sets in one pass. They cover the same deaths, so a rule has the same counts in each."""
    column_sets = [features.columns for features in feature_sets]
    return candidate_rules(
        basket_profiles(star, sorted(set().union(*column_sets))), column_sets, bounds
    )


def _format_itemset_output(itemsets_df: DataFrame) -> DataFrame:
    return itemsets_df.select(
        format_itemset("items").alias("itemset"),
        size("items").alias("item_count"),
        "basket_count",
        expr("basket_count / total AS support"),
    )
