"""Star schema tables and the jobs for their full and incremental loads."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crashmart.operators.frames import union_tagged
from crashmart.plans.records import cleaning_audit
from crashmart.session import run_concurrently
from crashmart.sources.inputs import read_input
from crashmart.sources.store import Snapshot, open_output, publish
from crashmart.warehouse import late_keys, model
from crashmart.warehouse.incremental import add_delivery, load_delivery
from crashmart.warehouse.star import RecordStar, StarOrPath, open_star, write_star

log = logging.getLogger(__name__)

AUDIT = "cleaning_audit"
DELIVERY_CUTOFFS = ("2023-01-01", "2024-01-01")

WIDE_COLUMNS = (
    model.FACT_PERSON.key,
    "crash_id",
    *model.DIM_DATE.attributes,
    *model.DIM_HOLIDAY.attributes,
    *model.DIM_PERSON.attributes,
    *model.DIM_LOCATION.natural_key,
    *model.DIM_ROAD.attributes,
    *model.DIM_VEHICLE.attributes,
    *model.DIM_CRASH_TYPE.attributes,
    *model.DIM_TIME.attributes,
)


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Build the eight dimensions and two fact tables from the raw inputs, overwriting any previous build.

    Cleaning audit counts are logged and stored alongside the tables. Returns each table's row count and,
    for fact tables, total deaths and the number of rows with a null dimension key.
    """
    store = open_output(spark, output, "star")
    with store.change(from_empty=True) as txn:
        run_concurrently(
            spark,
            lambda: write_star(
                RecordStar(spark, data_dir), txn, file_format=file_format
            ),
            lambda: txn.write(AUDIT, cleaning_audit(spark, data_dir), file_format),
        )
    if log.isEnabledFor(logging.INFO):
        for audit_row in store.read(AUDIT).collect():
            log.info("Cleaning %s, step %s, column %s: %d", *audit_row)
    return _build_summary(store)


def incremental_star_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[str] = DELIVERY_CUTOFFS,
    submissions: Sequence[int] = (1, 2, 3, 3),
) -> DataFrame:
    """Incrementally load crash records into a stored star schema, preserving existing surrogate keys.

    ``cutoffs`` splits the records by ``reported_at`` into deliveries (batches) numbered from 1; records with
    a null timestamp go in the last. ``submissions`` lists the deliveries to load, and any that are already
    loaded are skipped. Only crash records are read, so locations have null population and dwelling counts.
    Returns the stored crash fact table.
    """
    raw_df = read_input(spark, data_dir, model.CRASHES)
    delivery_filters = _delivery_filters(cutoffs)
    store = open_output(spark, output, "incremental-star")
    for delivery_id in submissions:
        load_delivery(store, delivery_id, raw_df.filter(delivery_filters[delivery_id]))
    return store.read(model.FACT_CRASH.name).drop(
        model.FACT_CRASH.key, "crash_count", model.FACT_YEAR
    )


def incremental_person_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[str] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Incrementally load crash and person records together, so that reports can run between full builds.

    Deliveries are split as in :func:`incremental_star_load`. Each continues the gapless sequence of fatality IDs
    and looks up keys in the dimensions loaded so far. Returns the stored person fact table.
    """
    crashes_df, people_df = (
        read_input(spark, data_dir, name) for name in (model.CRASHES, model.PEOPLE)
    )
    store = open_output(spark, output, "incremental-star")
    for delivery_id, predicate in _delivery_filters(cutoffs).items():
        load_delivery(
            store,
            delivery_id,
            crashes_df.filter(predicate),
            people_df.filter(predicate),
            lookups=data_dir,
        )
    return store.read(model.FACT_PERSON.name).drop(model.FACT_YEAR)


def rekey_unmatched_deaths(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[str] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Load all deaths with the first crash delivery, then backfill null keys from late-arriving dimension rows.

    Deliveries are split as in :func:`incremental_star_load`, and any that are already loaded are skipped.
    Returns the person fact table, with each row's count of backfilled keys and the last delivery to backfill one.
    """
    crashes_df, people_df = (
        read_input(spark, data_dir, name) for name in (model.CRASHES, model.PEOPLE)
    )
    store = open_output(spark, output, "late-keys")
    for delivery_id, predicate in _delivery_filters(cutoffs).items():
        if delivery_id not in store.marks.get("deliveries", []):
            with store.change() as txn:
                add_delivery(txn, delivery_id, crashes_df.filter(predicate))
                if late_keys.PENDING_DEATHS in txn:
                    late_keys.backfill_keys(txn, delivery_id)
                else:
                    late_keys.initialize_person_fact(txn, delivery_id, people_df)
    return store.read(model.FACT_PERSON.name).drop(model.FACT_YEAR)


def dim_time(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Return the distinct times of day in the cleaned crashes, keyed by first appearance."""
    return open_star(spark, source).table(model.DIM_TIME)


def dim_person(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Return the combinations of age, gender and road user in the fatality records, with age groups."""
    return open_star(spark, source).table(model.DIM_PERSON)


def dim_date(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Return the observed combinations of year, month and weekday name, keyed in sort order."""
    return open_star(spark, source).table(model.DIM_DATE)


def dim_holiday(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Return the observed pairs of Christmas and Easter flags. Surrogate keys have no fixed meaning."""
    return open_star(spark, source).table(model.DIM_HOLIDAY)


def dim_road(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Return the observed pairs of road type and speed limit, with speed categories."""
    return open_star(spark, source).table(model.DIM_ROAD)


def dim_vehicle(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Return the observed combinations of bus and truck involvement."""
    return open_star(spark, source).table(model.DIM_VEHICLE)


def dim_crash_type(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Return the distinct crash types, treating a missing type as its own member."""
    return open_star(spark, source).table(model.DIM_CRASH_TYPE)


def dim_location(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Return the crash locations, with population and dwelling counts for their area."""
    return open_star(spark, source).table(model.DIM_LOCATION)


def fact_fatal_crash(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Return one row per cleaned crash record, with six dimension keys and the fatality count."""
    return open_star(spark, source).table(model.FACT_CRASH)


def fact_person_fatality(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Return each death with a gapless ID and eight dimension keys. Values not in any crash record get null keys."""
    return open_star(spark, source).table(model.FACT_PERSON)


def fatality_wide_table(
    spark: SparkSession, source: StarOrPath, output: str | None = None
) -> DataFrame:
    """Publish a denormalized table with one row per death that matches all eight dimensions."""
    return publish(
        open_star(spark, source).fully_matched_people(*WIDE_COLUMNS),
        output,
        "fatality_wide_table",
    )


def _delivery_filters(cutoffs: Sequence[str]) -> dict[int, Column]:
    """Return the raw-record filter for each delivery, in a form that allows predicate pushdown and file skipping."""
    reported_at = col("reported_at")
    bounds = [lit(cutoff).cast("timestamp_ntz") for cutoff in cutoffs]
    range_filters = [
        (reported_at >= start) & (reported_at < end) for start, end in pairwise(bounds)
    ]
    return dict(
        enumerate(
            [
                reported_at < bounds[0],
                *range_filters,
                (reported_at >= bounds[-1]) | reported_at.isNull(),
            ],
            start=1,
        )
    )


def _build_summary(star: Snapshot) -> DataFrame:
    table_stats = {}
    for dimension in model.DIMENSIONS:
        table_stats[dimension.name] = star.read(dimension.name).selectExpr(
            "count(*) AS row_count"
        )
    for fact in model.FACTS:
        deaths_col = model.DEATH_COLUMNS[fact.name]
        has_null_key = " OR ".join(
            f"{dimension.key} IS NULL" for dimension in fact.dimensions
        )
        table_stats[fact.name] = star.read(fact.name).selectExpr(
            "count(*) AS row_count",
            f"count_if({has_null_key}) AS unmatched_rows",
            f"coalesce(sum({deaths_col}), 0) AS deaths",
        )
    return union_tagged(table_stats, "table_name")
