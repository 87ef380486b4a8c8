from __future__ import annotations

import csv
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import col

from crashmart.operators import baskets, itemsets, rules
from crashmart.operators.frames import literal_frame
from crashmart.plans import estimates, mining
from crashmart.sources.store import Store


def brute_force_frequent_itemsets(
    rows: list[dict], min_support: float
) -> dict[tuple, int]:
    counts = Counter()
    for row in rows:
        items = sorted(
            f"{column}={value}" for column, value in row.items() if value is not None
        )
        counts.update(
            subset
            for size in range(1, len(items) + 1)
            for subset in combinations(items, size)
        )
    return {
        items: count
        for items, count in counts.items()
        if count >= Fraction(str(min_support)) * len(rows)
    }


def collect_itemset_counts(itemsets_df) -> dict[tuple, int]:
    rows = itemsets_df.collect()
    assert len(rows) == len({tuple(row["items"]) for row in rows})
    return {tuple(row["items"]): row.basket_count for row in rows}


def make_weighted_profiles(spark, rows: list[dict], schema: str):
    return baskets.count_distinct_baskets(
        literal_frame(spark, [list(row.values()) for row in rows], schema)
    )


def test_itemsets_per_group_and_column_set_match_brute_force(any_spark):
    rng = random.Random(3)
    choices = {
        "g": ["x", "x", None],
        "a": ["1, b=2", "1", None],
        "a1": [True, False, None],
        "a_": ["", "😀", "\uffee"],
    }
    choices |= dict.fromkeys("bcdef", [2, 2, 3])
    rows = [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(200)
    ]
    rows.append({**rows[0], "g": "alone"})
    profiles_df = make_weighted_profiles(
        any_spark,
        rows,
        "g string, a string, a1 boolean, a_ string, b int, c int, d int, e int, f int",
    )
    column_sets = [["a", "a1", "a_", "b", "c", "d", "e"], ["a", "b", "f"]]
    itemsets_df = itemsets.frequent_itemsets(
        profiles_df, column_sets, 0.07, ["g"]
    ).frame
    for group in ("x", None, "alone"):
        expected = {}
        for columns in column_sets:
            expected |= brute_force_frequent_itemsets(
                [
                    {name: row[name] for name in columns}
                    for row in rows
                    if row["g"] == group
                ],
                0.07,
            )
        assert (
            collect_itemset_counts(itemsets_df.filter(col("g").eqNullSafe(group)))
            == expected
        )


def test_single_chunk_search_is_distributed_across_tasks(spark, monkeypatch):
    original_search = itemsets.frequent_in_chunk
    task_counts = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def search_spy(*args):
        chunk_itemsets = original_search(*args)
        task_counts.add([(TaskContext.get().partitionId(), len(chunk_itemsets))])
        return chunk_itemsets

    monkeypatch.setattr(itemsets, "frequent_in_chunk", search_spy)
    rng = random.Random(5)
    rows = [{column: rng.randrange(2) for column in "abcdefgh"} for _ in range(300)]
    profiles_df = make_weighted_profiles(
        spark, rows, ", ".join(f"{column} int" for column in rows[0])
    )
    actual = collect_itemset_counts(
        itemsets.frequent_itemsets(profiles_df, [list(rows[0])], 0.02).frame
    )
    itemsets_per_task = Counter(
        task for task, count in task_counts.value for _ in range(count)
    )
    assert actual == brute_force_frequent_itemsets(
        rows, 0.02
    ) and itemsets_per_task.total() == len(actual)
    assert (
        len(itemsets_per_task) >= 4
        and max(itemsets_per_task.values()) < len(actual) / 2
    )


def test_long_itemsets_with_many_rare_items_match_brute_force(spark):
    columns = [f"c{index}" for index in range(10)]
    rows = [
        {
            name: row if (row + index) % 10 else None
            for index, name in enumerate(columns)
        }
        for row in range(75)
    ]
    result = itemsets.frequent_itemsets(
        make_weighted_profiles(
            spark, rows, ", ".join(f"{name} int" for name in columns)
        ),
        [columns],
        0.01,
    )
    assert collect_itemset_counts(result.frame) == brute_force_frequent_itemsets(
        rows, 0.01
    )


def test_large_weights_are_counted_exactly_at_support_threshold(any_spark):
    low_weight_rows = [(f"light {row}", None, 1) for row in range(99)]
    high_weight_rows = [
        ("at", 1, 7 * 10**15),
        ("below", 1, 7 * 10**15 - 1),
        (None, 2, 86 * 10**15 - 98),
    ]
    profiles_df = literal_frame(
        any_spark,
        low_weight_rows + high_weight_rows,
        "a string, b int, basket_count bigint",
    )
    assert collect_itemset_counts(
        itemsets.frequent_itemsets(profiles_df, [["a", "b"]], 0.07).frame
    ) == {
        ("a=at",): 7 * 10**15,
        ("a=at", "b=1"): 7 * 10**15,
        ("b=1",): 14 * 10**15 - 1,
        ("b=2",): 86 * 10**15 - 98,
    }


def test_warehouse_itemsets_match_fp_growth(spark, tiny_data):
    model = FPGrowth(minSupport=0.02).fit(mining.mining_baskets(spark, tiny_data))
    expected = {
        "{" + ", ".join(sorted(row["items"])) + "}": row.freq
        for row in model.freqItemsets.collect()
    }
    assert (
        dict(
            mining.frequent_itemsets(spark, tiny_data)
            .select("itemset", "basket_count")
            .collect()
        )
        == expected
    )


def test_rule_thresholds_are_inclusive_and_equal_ratios_tie(spark):
    counts = Counter({("p", "x"): 3, ("p", "y"): 2, ("o", "x"): 87, ("o", "y"): 58})
    rows = [{"a": a, "t": t} for a, t in counts.elements()]
    frequent = itemsets.frequent_itemsets(
        make_weighted_profiles(spark, rows, "a string, t string"), [["a", "t"]], 0.02
    )
    ranked_df = rules.strongest(rules.rules_for_target(frequent, "t=", 0.6, 1.0), 10)
    assert sorted(
        ranked_df.select("rule_rank", *rules.SIDES, *rules.METRICS).collect()
    ) == [
        (1, "{a=o}", "{t=x}", 0.58, 0.6, 1.0),
        (2, "{a=p}", "{t=x}", 0.02, 0.6, 1.0),
    ]


def test_rejects_zero_min_support(spark):
    with pytest.raises(ValueError, match="min_support"):
        itemsets.frequent_itemsets(
            make_weighted_profiles(spark, [], "a int"), [["a"]], 0
        )


def test_unknown_feature_option_adds_no_column():
    assert mining.FeatureSet("category", "none", "none").columns == [
        *mining.COMMON_FEATURES,
        "speed_category",
    ]


def test_sampled_profiles_preserve_support_within_error_bound(spark):
    profiles_df = spark.range(600_000).selectExpr(
        "id",
        "id % 10 AS a",
        "id % 7 < 2 AS b",
        "id % 47 AS c",
        "IF(id = 5, 3000000, 1 + id % 13) AS basket_count",
    )
    sample_size = baskets.required_sample_size(0.005, 0.05)
    sampled_df = baskets.sample_weighted_baskets(profiles_df, sample_size)
    assert sampled_df.count() < sample_size < 200_000

    def compute_supports(df, min_support):
        rows = itemsets.frequent_itemsets(
            df, [["a", "b", "c"]], min_support
        ).frame.collect()
        return {tuple(row["items"]): row.basket_count / row.total for row in rows}

    exact = compute_supports(profiles_df, 0.015)
    estimated = compute_supports(sampled_df, 0.02)
    assert (
        {items for items, support in exact.items() if support >= 0.025}
        <= estimated.keys()
        <= exact.keys()
    )
    assert estimated == pytest.approx(
        {items: exact[items] for items in estimated}, abs=0.005, rel=0.05
    )


def test_approximate_itemsets_are_exact_on_small_data(spark, awkward_data):
    exact_df = mining.frequent_itemsets(spark, awkward_data).drop("basket_count")
    assert sorted(
        estimates.approx_frequent_itemsets(spark, awkward_data).collect()
    ) == sorted(exact_df.collect())


def test_top_rules_are_written_as_one_csv_file_in_rank_order(
    spark, tiny_data, tmp_path
):
    constraints = mining.RuleConstraints(
        target="crash_type=", min_support=0.1, min_confidence=0.5
    )
    top_rules = mining.mine_top_rules(
        spark, tiny_data, str(tmp_path), constraints, top_k=7
    ).collect()
    (csv_path,) = Path(Store(spark, tmp_path).paths(mining.TOP_RULES)[0]).glob("*.csv")
    header, *csv_rows = csv.reader(csv_path.read_text().splitlines())
    assert header == ["antecedents", "consequents", "support", "confidence", "lift"]
    assert csv_rows == [[str(value) for value in row[1:]] for row in top_rules]
    assert [row.rule_rank for row in top_rules] == list(range(1, 8))
    assert all(
        row.consequents.startswith("{crash_type=") and row.support >= 0.1
        for row in top_rules
    )


def test_approximate_itemsets_stay_within_error_bound_when_sampled(spark, small_data):
    exact = dict(
        mining.frequent_itemsets(spark, small_data, min_support=0.05)
        .select("itemset", "support")
        .collect()
    )
    approx_df = estimates.approx_frequent_itemsets(
        spark, small_data, min_support=0.1, absolute_error=0.05
    )
    estimated = dict(approx_df.select("itemset", "support_estimate").collect())
    assert (
        0
        < max(abs(support - exact[itemset]) for itemset, support in estimated.items())
        <= 0.05
    )
    assert estimated.keys() >= {
        itemset for itemset, support in exact.items() if support >= 0.15
    }
