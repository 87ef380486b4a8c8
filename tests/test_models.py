"""Test models and estimates that have no exact expected output, using invariants and holdout accuracy."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest

from crashmart.operators.forecast import forecast_year
from crashmart.operators.frames import literal_frame
from crashmart.operators.proportional_fit import fit_two_way_totals
from crashmart.plans import estimates, models
from crashmart.plans.cross_checks import read_cross_check_sql
from crashmart.sources.inputs import input_path
from crashmart.sources.store import Store
from tests.builders import make_record, write_inputs
from tests.compare import connect


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_reference_rows(data_dir: str, query_name: str, columns) -> list[tuple]:
    return (
        connect(data_dir)
        .sql(f"SELECT {', '.join(columns)} FROM ({read_cross_check_sql(query_name)})")
        .fetchall()
    )


def fit_reference_model(observed: Counter, iterations: int) -> dict:
    fitted = dict.fromkeys(product(*map(set, zip(*observed))), 1.0)
    for a, b in list(combinations(range(3), 2)) * iterations:
        target, total = Counter(), Counter()
        for cell, value in fitted.items():
            target[cell[a], cell[b]] += observed[cell]
            total[cell[a], cell[b]] += value
        fitted = {
            c: v * target[c[a], c[b]] / total[c[a], c[b]]
            for c, v in fitted.items()
            if target[c[a], c[b]]
        }
    return fitted


def test_expected_counts_converge_to_reference_fit(spark, data_dir, tmp_path):
    deaths = fetch_reference_rows(
        data_dir, "fatality_wide_table", ["age_group", "road_user", "speed_category"]
    )
    observed = Counter(death for death in deaths if death[0])
    reference_fit = fit_reference_model(observed, 2000)
    cells = models.expected_death_counts(spark, data_dir, str(tmp_path)).collect()
    assert {cell[:3]: cell.observed for cell in cells} == observed
    for cell in cells:
        assert (cell.expected, cell.ratio) == pytest.approx(
            (reference_fit[cell[:3]], cell.observed / reference_fit[cell[:3]]), rel=0.01
        )
    fit_metrics = Store(spark, tmp_path).marks["fit"]
    assert fit_metrics["iterations"] > 0 and fit_metrics["gap"] < 1e-3


def test_fit_with_boundary_solution_converges_or_raises(any_spark):
    # With zero counts in two opposite corners, standard iterative proportional fitting converges
    # to the observed table, but very slowly.
    observed = Counter(
        {cell: index % 7 for index, cell in enumerate(product("ab", ["x", None], "pq"))}
    )
    df = literal_frame(any_spark, observed.elements(), "a string, b string, c string")
    fit = fit_two_way_totals(df, ["a", "b", "c"])
    assert {cell[:3]: cell.expected for cell in fit.cells.collect()} == pytest.approx(
        dict(+observed), rel=0.01
    )
    with pytest.raises(RuntimeError, match="2 iterations"):
        fit_two_way_totals(df, ["a", "b", "c"], max_iterations=2)


def mismatches(profile, centre) -> int:
    return sum(a != b for a, b in zip(profile, centre))


def count_values_by_column(profiles: Counter) -> list[Counter]:
    return [Counter(values) for values in zip(*profiles.elements())]


def test_clustering_converges_deterministically_and_reduces_cost(
    spark, data_dir, tmp_path
):
    deaths = Counter(
        fetch_reference_rows(data_dir, "fatality_wide_table", models.SCENARIO_COLUMNS)
    )
    rows = models.cluster_fatality_profiles(spark, data_dir, str(tmp_path)).collect()
    centres = dict(Store(spark, tmp_path).read("centres").collect())
    assert {row[:6]: row.deaths for row in rows} == deaths
    assert {row.cluster_id: row.centre for row in rows} == centres and sorted(
        centres
    ) == list(range(1, 9))
    for row in rows:
        assert (
            row.mismatches
            == mismatches(row, row.centre)
            == min(mismatches(row, other) for other in centres.values())
        )
    for cluster_id, centre in centres.items():
        members = Counter(
            {row[:6]: row.deaths for row in rows if row.cluster_id == cluster_id}
        )
        assert all(
            counts[value] == max(counts.values())
            for value, counts in zip(centre, count_values_by_column(members))
        )
    single_cluster_cost = sum(
        deaths.total() - max(counts.values())
        for counts in count_values_by_column(deaths)
    )
    assert sum(row.mismatches * row.deaths for row in rows) <= 0.7 * single_cluster_cost
    assert sorted(
        models.cluster_fatality_profiles(spark, data_dir).collect(), key=repr
    ) == sorted(rows, key=repr)


def test_road_user_model_beats_baseline_on_holdout_years(spark, small_data, tmp_path):
    predictions = models.predict_road_user(spark, small_data, str(tmp_path)).collect()
    deaths = fetch_reference_rows(
        small_data,
        "fatality_wide_table",
        ["fact_person_fatality_id", "year", "road_user"],
    )
    train_label_counts = Counter(
        user for _, year, user in deaths if user != "Unknown" and year and year <= 2022
    )
    expected_splits = {key: "test" for key, year, _ in deaths if year and year > 2022}
    expected_splits |= {key: "impute" for key, _, user in deaths if user == "Unknown"}
    assert sorted(row[:2] for row in predictions) == sorted(expected_splits.items())
    assert all(
        row.predicted_road_user in train_label_counts and 0 <= row.probability <= 1
        for row in predictions
    )

    test_rows = [row for row in predictions if row.scored_as == "test"]
    accuracy = sum(row.road_user == row.predicted_road_user for row in test_rows) / len(
        test_rows
    )
    baseline = sum(
        row.road_user == train_label_counts.most_common(1)[0][0] for row in test_rows
    ) / len(test_rows)
    assert accuracy >= baseline + 0.08
    assert Store(spark, tmp_path).marks["test"] == pytest.approx(
        {"accuracy": accuracy, "baseline_accuracy": baseline}
    )


def test_road_user_model_handles_single_class_and_unseen_values(spark, tmp_path):
    unseen_values = {
        "crash_type": None,
        "dayweek": None,
        "national_road_type": "Ferry",
        "age": 999,
    }
    fatalities = [
        make_record(1, year=2020),
        make_record(2, road_user="Cyclist", **unseen_values),
        make_record(3, year=None, road_user=None),
    ]
    predictions_df = models.predict_road_user(
        spark,
        write_inputs(tmp_path, crash_records=fatalities, fatality_records=fatalities),
    )
    assert sorted(predictions_df.collect()) == [
        (2, "test", "Cyclist", "Passenger", 1.0),
        (3, "impute", "Unknown", "Passenger", 1.0),
    ]


def test_rule_classifier_metrics_match_predictions(spark, tiny_data, tmp_path):
    predictions_df = models.rule_classifier(spark, tiny_data, str(tmp_path))
    metrics_df = predictions_df.selectExpr(
        "count(confidence) / count(*) AS coverage",
        "count_if(road_user = predicted_road_user) / count(*) AS accuracy",
    )
    assert Store(spark, tmp_path).marks["test"] == pytest.approx(
        metrics_df.first().asDict()
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, small_data, tmp_path
):
    rows = models.forecast_monthly_deaths(spark, small_data).collect()
    deaths = Counter(
        fetch_reference_rows(small_data, "clean_fatalities", ["state", "month", "year"])
    )
    assert all(
        (row.actual_deaths, row.previous_deaths)
        == (deaths[(*row[:2], 2024)], deaths[(*row[:2], 2023)])
        for row in rows
    )
    error = sum(abs(row.forecast_deaths - row.actual_deaths) for row in rows)
    assert error <= 0.95 * sum(
        abs(row.previous_deaths - row.actual_deaths) for row in rows
    )

    history = pq.read_table(
        input_path(small_data, "fatality_records"), filters=[("year", "<", 2024)]
    ).to_pylist()
    history_only_forecast = models.forecast_monthly_deaths(
        spark, write_inputs(tmp_path, fatality_records=history)
    ).collect()
    assert {
        row[:2]: row.forecast_deaths for row in history_only_forecast
    } == pytest.approx({row[:2]: row.forecast_deaths for row in rows})


def test_forecast_covers_every_month_of_every_known_state(spark, awkward_data):
    rows = models.forecast_monthly_deaths(spark, awkward_data).collect()
    assert sorted(row[:2] for row in rows) == list(
        product(["", "NSW", "Qld", "Vic"], range(1, 13))
    )
    assert all(0 <= row.forecast_deaths < math.inf for row in rows)


def test_forecast_captures_trend_and_seasonality_despite_outlier_years(spark):
    def synthetic_count(base_count: int, year: int, month: int) -> int:
        return round(
            base_count
            * 1.1 ** (year - 2010)
            * (2 if month == 12 else 1)
            * (0.5 if year == 2022 else 1)
        )

    history = [
        (base_count, *date, synthetic_count(base_count, *date))
        for base_count in (300, 900)
        for date in product(range(2010, 2024), range(1, 13))
    ]
    monthly_df = literal_frame(
        spark,
        [*history, (300, 1900, 1, 1)],
        "series int, year int, month int, count bigint",
    )
    for base_count, month, forecast in forecast_year(
        monthly_df, "series", 2024
    ).collect():
        assert forecast == pytest.approx(
            synthetic_count(base_count, 2024, month), rel=0.01
        )


def test_approx_distinct_crashes_are_within_tolerance(spark, data_dir, tmp_path):
    crash_ids_by_group = {}
    for state, user, year, crash_id in fetch_reference_rows(
        data_dir, "clean_fatalities", ["state", "road_user", "year", "crash_id"]
    ):
        if crash_id is not None:
            for key in ((state, user, year, False), (state, user, None, True)):
                crash_ids_by_group.setdefault(key, []).append(crash_id)
    rows = estimates.approx_distinct_crashes(spark, data_dir, str(tmp_path)).collect()
    assert {row[:4]: row.deaths for row in rows} == {
        key: len(ids) for key, ids in crash_ids_by_group.items()
    }
    assert all(
        row.crashes_estimate
        == pytest.approx(len(set(crash_ids_by_group[row[:4]])), rel=0.05, abs=2)
        for row in rows
    )
    assert Store(spark, tmp_path).row_count("crash_sketches") == sum(
        not row.all_years for row in rows
    )


@pytest.mark.parametrize(
    "query",
    [
        models.expected_death_counts,
        models.cluster_fatality_profiles,
        models.predict_road_user,
        models.forecast_monthly_deaths,
        estimates.approx_distinct_crashes,
        estimates.approx_frequent_itemsets,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_inputs(tmp_path)).collect() == []
