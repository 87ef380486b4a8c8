"""Association rules from frequent itemsets.

A rule consists of two sorted arrays, ``antecedent`` and ``consequent``, and four basket counts: ``rule_count``,
``antecedent_count``, ``consequent_count`` and ``total``. Thresholds and ranks are evaluated on these counts, so
equal fractions tie exactly. The doubles ``support``, ``confidence`` and ``lift`` and the strings
``antecedents`` and ``consequents`` are for display.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, get

from crashmart.functions.numbers import (
    fraction_at_least,
    fraction_sort_key,
    multiply_counts,
    round_half_even,
)
from crashmart.functions.text import format_itemset
from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.ordering import number_rows, top_k
from crashmart.operators.sizing import SizedFrame, materialize

SIDES = ("antecedents", "consequents")
METRICS = ("support", "confidence", "lift")


def generate_rules(itemsets: SizedFrame, min_lift: float) -> DataFrame:
    """Generate all rules with a non-empty antecedent and consequent that meet ``min_lift``."""
    candidates_df = _explode_splits(
        itemsets.spread(), "items", "antecedent", "consequent"
    )
    return _described(
        _join_support_counts(candidates_df, itemsets, []).filter(
            fraction_at_least(*_metric_fractions()["lift"], min_lift)
        )
    )


def rules_for_target(
    itemsets: SizedFrame,
    target_prefix: str,
    min_confidence: float,
    min_lift: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Generate rules that meet both thresholds and have a single-item consequent starting with ``target_prefix``."""
    exploded_df = itemsets.frame.filter("size(items) > 1").withColumn(
        "item", explode("items")
    )
    candidates_df = exploded_df.filter(
        col("item").startswith(target_prefix)
    ).selectExpr(
        "*", "array_remove(items, item) AS antecedent", "array(item) AS consequent"
    )
    fractions = _metric_fractions()
    meets_thresholds = fraction_at_least(
        *fractions["confidence"], min_confidence
    ) & fraction_at_least(*fractions["lift"], min_lift)
    return _described(
        _join_support_counts(candidates_df, itemsets, group_cols).filter(
            meets_thresholds
        )
    )


def strongest(rules_df: DataFrame, k: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rules per group by lift, then confidence, then rule text, with their ``rule_rank``."""
    rule_count = col("rule_count")
    antecedent_count = col("antecedent_count")
    # The total is constant within a group, so it can be omitted from the lift sort key.
    lift = fraction_sort_key(
        rule_count, multiply_counts(antecedent_count, col("consequent_count"))
    )
    return top_k(
        rules_df,
        k,
        [lift.desc(), fraction_sort_key(rule_count, antecedent_count).desc(), *SIDES],
        "rule_rank",
        group_cols,
    )


def with_rounded_metrics(rules_df: DataFrame, decimal_places: int) -> DataFrame:
    return rules_df.withColumns(
        {
            name: round_half_even(*fraction, decimal_places)
            for name, fraction in _metric_fractions().items()
        }
    )


def drop_redundant_rules(rules_df: DataFrame) -> DataFrame:
    """Drop a rule if another has a proper subset of its antecedent, the same consequent and no lower confidence."""
    materialized = materialize(rules_df)
    general_rules_df = materialized.frame.selectExpr(
        "antecedent AS fewer",
        "consequent",
        "rule_count AS other_hits",
        "antecedent_count AS other_applies",
    )
    subsets_df = _explode_splits(materialized.frame, "antecedent", "fewer", "_rest")
    pairs_df = join_broadcast_or_salted(
        subsets_df,
        materialized.reshaped(general_rules_df),
        ["fewer", "consequent"],
        "inner",
    )
    scaled_confidence = multiply_counts(col("rule_count"), col("other_applies"))
    scaled_general_confidence = multiply_counts(
        col("other_hits"), col("antecedent_count")
    )
    redundant_df = (
        pairs_df.filter(scaled_general_confidence >= scaled_confidence)
        .select("antecedent", "consequent")
        .distinct()
    )
    return materialized.frame.join(
        redundant_df, ["antecedent", "consequent"], "left_anti"
    )


def best_rule_per_basket(baskets_df: DataFrame, rules: SizedFrame) -> DataFrame:
    """Return the highest-confidence matching rule for each distinct ``items`` array that has a match.

    Ties are broken by higher support, then rule text. To avoid a cross join, each rule is indexed by
    its first antecedent item and compared only with baskets containing that item.
    """
    confidence = fraction_sort_key(col("rule_count"), col("antecedent_count"))
    ranked_rules = materialize(
        number_rows(
            rules, [confidence.desc(), desc("rule_count"), *SIDES], "precedence"
        )
    )
    rule_index_df = ranked_rules.frame.select(
        get("antecedent", 0).alias("item"),
        "antecedent",
        "precedence",
        _bloom_signature("antecedent").alias("needed"),
    )
    basket_items_df = baskets_df.select(
        "items", _bloom_signature("items").alias("offered")
    ).withColumn("item", explode("items"))
    candidates_df = join_broadcast_or_salted(
        basket_items_df, ranked_rules.reshaped(rule_index_df), ["item"], "inner"
    )
    matches_df = candidates_df.filter(
        expr("needed & offered = needed") & contains_all("items", "antecedent")
    )
    best_matches_df = matches_df.groupBy("items").agg(
        F.min("precedence").alias("precedence")
    )
    rule_details = ranked_rules.select(
        "precedence", "antecedents", "consequent", "confidence"
    )
    return join_broadcast_or_salted(
        best_matches_df, rule_details, ["precedence"], "inner"
    ).drop("precedence")


def contains_all(items_col: str, subset_col: str) -> Column:
    """Check whether the array in ``items_col`` contains every item in ``subset_col``."""
    return expr(f"size(array_except({subset_col}, {items_col})) = 0")


def _bloom_signature(items_col: str) -> Column:
    """Build a 64-bit Bloom signature with one hashed bit per item, used to rule out non-subsets cheaply."""
    return expr(
        f"aggregate({items_col}, 0L, (bits, item) -> bits | shiftleft(1L, hash(item) & 63))"
    )


def _explode_splits(
    df: DataFrame, items_col: str, subset_col: str, complement_col: str
) -> DataFrame:
    """Emit one row per split of an array into two non-empty parts. Arrays hold at most one item per source column."""
    bitmasks_df = df.filter(f"size({items_col}) > 1").selectExpr(
        "*", f"explode(sequence(1L, shiftleft(1L, size({items_col})) - 2)) AS _choice"
    )
    return bitmasks_df.selectExpr(
        "* EXCEPT (_choice)",
        f"filter({items_col}, (item, place) -> bit_get(_choice, place) = 1) AS {subset_col}",
        f"filter({items_col}, (item, place) -> bit_get(_choice, place) = 0) AS {complement_col}",
    )


def _join_support_counts(
    candidates_df: DataFrame, itemsets: SizedFrame, group_cols: Sequence[str]
) -> DataFrame:
    rules_df = candidates_df.selectExpr(
        *group_cols, "antecedent", "consequent", "basket_count AS rule_count", "total"
    )
    for side in ("antecedent", "consequent"):
        counts_df = itemsets.frame.selectExpr(
            *group_cols, f"items AS {side}", f"basket_count AS {side}_count"
        )
        rules_df = join_broadcast_or_salted(
            rules_df,
            itemsets.reshaped(counts_df),
            [*group_cols, side],
            "inner",
            null_safe=bool(group_cols),
        )
    return rules_df


def _metric_fractions() -> dict[str, tuple[Column, Column]]:
    """Return each metric as a (numerator, denominator) pair."""
    rule_count = col("rule_count")
    antecedent_count = col("antecedent_count")
    total = col("total")
    lift = (
        multiply_counts(rule_count, total),
        multiply_counts(antecedent_count, col("consequent_count")),
    )
    return {
        "support": (rule_count, total),
        "confidence": (rule_count, antecedent_count),
        "lift": lift,
    }


def _described(rules_df: DataFrame) -> DataFrame:
    return rules_df.withColumns(
        {
            "antecedents": format_itemset("antecedent"),
            "consequents": format_itemset("consequent"),
            "support": expr("rule_count / total"),
            "confidence": expr("rule_count / antecedent_count"),
            "lift": expr(
                "(double(rule_count) * total) / (double(antecedent_count) * consequent_count)"
            ),
        }
    )
