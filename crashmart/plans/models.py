"""Fatality models: expected counts, scenario clustering, road-user classification and a monthly forecast.

Each job saves its model to its output and records evaluation metrics in the log and the output's metadata (``marks``).
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    regexp_replace,
    when,
)

from crashmart.operators import baskets, kmodes, rules
from crashmart.operators.forecast import forecast_year
from crashmart.operators.frames import literal_frame, union_all
from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.proportional_fit import fit_two_way_totals
from crashmart.operators.sizing import materialize
from crashmart.plans.mining import (
    FeatureSet,
    RuleConstraints,
    basket_profiles,
    candidate_rules,
)
from crashmart.sources.inputs import read_input
from crashmart.sources.store import Change, open_output
from crashmart.warehouse.cleaning import UNKNOWN
from crashmart.warehouse.dimensions import stage_records
from crashmart.warehouse.model import FACT_PERSON, PEOPLE
from crashmart.warehouse.star import StarOrPath, open_star

log = logging.getLogger(__name__)

LAST_TRAINING_YEAR = 2022
SCENARIO_COLUMNS = (
    "gender",
    "age_group",
    "road_user",
    "time_of_day",
    "crash_type",
    "speed_category",
)
PREDICTORS = (
    "age_group",
    "gender",
    "crash_type",
    "speed_category",
    "time_of_day",
    "day_type",
    "road_type",
)

_PREDICTION_SCHEMA = f"{FACT_PERSON.key} bigint, scored_as string, road_user string, predicted_road_user string, probability double"


def expected_death_counts(
    spark: SparkSession, source: StarOrPath, output: str | None = None
) -> DataFrame:
    """Compare deaths by age group, road user and speed category with the counts expected from two-way marginals.

    A ``ratio`` far from 1 indicates a three-way interaction that no pair of attributes explains.
    """
    keys = ("age_group", "road_user", "speed_category")
    fit = fit_two_way_totals(
        open_star(spark, source)
        .fully_matched_people(*keys)
        .filter("age_group IS NOT NULL"),
        keys,
    )
    cells_df = fit.cells.selectExpr(
        *keys, "observed", "expected", "observed / expected AS ratio"
    )
    with open_output(spark, output, "expected-deaths").change() as txn:
        txn.write("expected_death_counts", cells_df)
        _record_metrics(txn, "fit", iterations=fit.iterations, gap=fit.gap)
    return txn.read("expected_death_counts")


def cluster_fatality_profiles(
    spark: SparkSession,
    source: StarOrPath,
    output: str | None = None,
    clusters: int = 8,
) -> DataFrame:
    """Cluster deaths into scenarios with k-modes to help target safety campaigns, and save the ``centres`` table."""
    weighted_df = basket_profiles(
        open_star(spark, source), SCENARIO_COLUMNS
    ).withColumnRenamed("basket_count", "deaths")
    profiles_df = materialize(
        weighted_df.withColumn("profile", array(*SCENARIO_COLUMNS))
    ).frame
    centres = kmodes.fit_modes(profiles_df, "profile", "deaths", clusters)
    with open_output(spark, output, "scenarios").change() as txn:
        centres_df = literal_frame(
            spark, enumerate(centres, start=1), "cluster_id int, centre array<string>"
        )
        txn.write("centres", centres_df.coalesce(1))
    clustered_df = kmodes.assign_clusters(profiles_df, "profile", centres)
    return clustered_df.select(
        *SCENARIO_COLUMNS, "deaths", "cluster_id", "centre", "mismatches"
    )


def rule_classifier(
    spark: SparkSession,
    source: StarOrPath,
    output: str | None = None,
    features: FeatureSet = FeatureSet(),
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Mine and save road-user rules from the training years, then evaluate them as a classifier on later years.

    Predictions use the highest-confidence matching rule, falling back to the majority class if no rule matches.
    """
    star = open_star(spark, source)
    columns = features.columns
    is_training, is_test = _train_test_filters(last_training_year)
    deaths_df = star.fully_matched_people("year", *columns).filter(
        is_training | is_test
    )
    profiles_df = materialize(
        baskets.count_distinct_baskets(
            deaths_df.select(is_test.alias("is_test"), *columns)
        )
    ).frame
    train_df = profiles_df.filter("NOT is_test")
    items = baskets.basket_items(profiles_df, columns).alias("items")
    prediction = coalesce(
        regexp_replace(get("consequent", 0), "^road_user=", ""),
        lit(_most_frequent_road_user(train_df)),
    )

    with open_output(spark, output, "rule-classifier").change() as txn:
        txn.write("rules", candidate_rules(train_df, [columns], RuleConstraints()))
        # Match each distinct basket against the rules once, regardless of how many deaths share it.
        test_df = profiles_df.filter("is_test").select(
            items, "road_user", "basket_count"
        )
        best_rules = materialize(
            rules.best_rule_per_basket(test_df, txn.sized("rules"))
        )
        eval_df = join_broadcast_or_salted(test_df, best_rules, ["items"], "left")
        coverage, accuracy = _shares(
            eval_df, col("confidence").isNotNull(), prediction == col("road_user")
        )
        _record_metrics(txn, "test", coverage=coverage, accuracy=accuracy)

    test_deaths_df = star.fully_matched_people(
        FACT_PERSON.key, "year", *columns
    ).filter(is_test)
    scored_df = join_broadcast_or_salted(
        test_deaths_df.select(FACT_PERSON.key, "road_user", items),
        best_rules,
        ["items"],
        "left",
    )
    return scored_df.select(
        FACT_PERSON.key,
        "road_user",
        prediction.alias("predicted_road_user"),
        "antecedents",
        "confidence",
    )


def predict_road_user(
    spark: SparkSession,
    source: StarOrPath,
    output: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train a logistic regression for road-user type, evaluate it on later years and impute unknown values.

    Training uses distinct profiles weighted by death count. This yields the same model as
    training on every record, at a cost that does not grow with the number of records.
    """
    star = open_star(spark, source)
    is_training, is_test = _train_test_filters(last_training_year)
    split = (
        when(is_training, "train")
        .when(is_test, "test")
        .when(col("road_user") == UNKNOWN, "impute")
    )
    deaths_df = star.fully_matched_people("year", "road_user", *PREDICTORS).withColumn(
        "scored_as", split
    )
    profiles_df = materialize(
        baskets.count_distinct_baskets(deaths_df.drop("year"))
    ).frame
    train_df = profiles_df.filter("scored_as = 'train'")
    majority_class = _most_frequent_road_user(train_df)
    if majority_class is None:
        return literal_frame(spark, [], _PREDICTION_SCHEMA)

    with open_output(spark, output, "road-user-model").change() as txn:
        model_path = txn.marks["model"] = f"{txn.folder}/model"
        _build_road_user_pipeline().fit(train_df).save(model_path)
        unscored_df = (
            profiles_df.filter("scored_as != 'train'").select(*PREDICTORS).distinct()
        )
        txn.write("predictions", _predict(PipelineModel.load(model_path), unscored_df))
        predictions = txn.sized("predictions")
        eval_df = join_broadcast_or_salted(
            profiles_df.filter("scored_as = 'test'"),
            predictions,
            PREDICTORS,
            "inner",
            null_safe=True,
        )
        actual = col("road_user")
        accuracy, baseline = _shares(
            eval_df, actual == col("predicted_road_user"), actual == majority_class
        )
        _record_metrics(txn, "test", accuracy=accuracy, baseline_accuracy=baseline)

    keyed_deaths_df = star.fully_matched_people(
        FACT_PERSON.key, "year", "road_user", *PREDICTORS
    )
    inference_df = keyed_deaths_df.withColumn("scored_as", split).filter(
        "scored_as != 'train'"
    )
    scored_df = join_broadcast_or_salted(
        inference_df, predictions, PREDICTORS, "inner", null_safe=True
    )
    return scored_df.select(
        FACT_PERSON.key, "scored_as", "road_user", "predicted_road_user", "probability"
    )


def forecast_monthly_deaths(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = 2024
) -> DataFrame:
    """Forecast monthly deaths per state for ``year`` from earlier years, and compare them with actuals.

    The baseline is a seasonal naive forecast: the same month of the previous year.
    """
    people_df = stage_records(
        read_input(spark, data_dir, PEOPLE), "state", "year", "month"
    )
    valid_df = people_df.filter(col("year").between(1900, year)).filter(
        "state IS NOT NULL AND month BETWEEN 1 AND 12"
    )
    monthly_df = materialize(valid_df.groupBy("state", "year", "month").count()).frame

    def sum_deaths(target_year: int) -> Column:
        return F.sum(when(col("year") == target_year, col("count")).otherwise(0))

    comparison = materialize(
        union_all([forecast_year(monthly_df, "state", year), monthly_df])
        .groupBy("state", "month")
        .agg(
            sum_deaths(year).alias("actual_deaths"),
            sum_deaths(year - 1).alias("previous_deaths"),
            F.sum("forecast").alias("forecast_deaths"),
        )
        .filter("forecast_deaths IS NOT NULL"),
        absolute_error=expr("sum(abs(forecast_deaths - actual_deaths))"),
        baseline_absolute_error=expr("sum(abs(previous_deaths - actual_deaths))"),
    )
    with open_output(spark, output, "forecast").change() as txn:
        txn.write("forecast_monthly_deaths", comparison.frame)
        _record_metrics(txn, "test", **comparison.observed)
    return comparison.frame


def _train_test_filters(last_training_year: int) -> tuple[Column, Column]:
    """Return the filters for a train/test split by year, excluding unknown road users."""
    is_known = col("road_user") != UNKNOWN
    return is_known & (col("year") <= last_training_year), is_known & (
        col("year") > last_training_year
    )


def _most_frequent_road_user(profiles_df: DataFrame) -> str | None:
    totals_df = profiles_df.groupBy("road_user").agg(
        F.sum("basket_count").alias("deaths")
    )
    top_row = totals_df.orderBy(desc("deaths"), "road_user").first()
    return top_row.road_user if top_row else None


def _build_road_user_pipeline() -> Pipeline:
    # Feature hashing handles null and unseen values, and bounds the model size even with dirty categories.
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="road_user", outputCol="label", stringOrderType="alphabetAsc"
            ),
            FeatureHasher(
                inputCols=list(PREDICTORS), outputCol="features", numFeatures=1024
            ),
            LogisticRegression(
                family="multinomial",
                weightCol="basket_count",
                regParam=1e-3,
                maxIter=25,
            ),
        ]
    )


def _predict(model: PipelineModel, profiles_df: DataFrame) -> DataFrame:
    indexer, hasher, classifier = model.stages
    return classifier.transform(hasher.transform(profiles_df)).select(
        *profiles_df.columns,
        get(lit(indexer.labels), col("prediction").cast("int")).alias(
            "predicted_road_user"
        ),
        array_max(vector_to_array(col("probability"))).alias("probability"),
    )


def _shares(profiles_df: DataFrame, *conditions: Column) -> tuple[float | None, ...]:
    """Return the fraction of deaths matching each condition, weighting profiles by ``basket_count``."""
    weight = col("basket_count")
    share_exprs = [
        F.sum(when(condition, weight).otherwise(0)) / F.sum(weight)
        for condition in conditions
    ]
    return tuple(profiles_df.agg(*share_exprs).first())


def _record_metrics(txn: Change, name: str, **metrics: float | None) -> None:
    txn.marks[name] = metrics
    log.info(
        "%s: %s",
        name,
        ", ".join(f"{metric} = {value}" for metric, value in metrics.items()),
    )
