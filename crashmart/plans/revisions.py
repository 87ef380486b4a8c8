"""Jobs that apply crash revisions (corrections, late arrivals and withdrawals) and restate published figures."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crashmart.operators.frames import union_tagged
from crashmart.operators.ordering import with_row_number_and_lead
from crashmart.sources.inputs import read_input
from crashmart.sources.store import Snapshot, Store, open_output, publish
from crashmart.warehouse import revisions, summary
from crashmart.warehouse.model import (
    CRASHES,
    DEATH_COLUMNS,
    FACT_CRASH,
    FACT_PERSON,
    FACTS,
    REVISIONS,
)
from crashmart.warehouse.revised_star import revise_star, read_revised_fact
from crashmart.warehouse.star import RecordStar, write_star

log = logging.getLogger(__name__)

HISTORY_VALUES = (
    "state",
    "year",
    "month",
    "speed_limit",
    "national_road_type",
    "national_lga_name_2021",
    "number_fatalities",
)


def upsert_crash_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert revisions into the stored table of current crashes, and return that table.

    The first run initializes the table from the crash records. The merge is idempotent, and the previous
    version stays readable until it commits. Revisions that fail cleaning go to ``rejected_revisions``.
    """
    store = _open_initialized_store(spark, data_dir, output)
    with store.change() as txn:
        revisions.merge_revisions(txn, read_input(spark, data_dir, REVISIONS))
        _warn_on_rejected_revisions(store, txn)
    return revisions.current_crashes(store)


def apply_revisions_to_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply revisions to a stored star schema so that reports reflect them, and return both fact tables.

    The first run builds the star schema from the records. A revised crash has one row, and its person rows get
    its new dimension keys. A withdrawn crash is removed from both fact tables. The operation is idempotent.
    """
    store = open_output(spark, output, "revised-star")
    if FACT_CRASH.name not in store:
        with store.change() as txn:
            write_star(RecordStar(spark, data_dir), txn)
    with store.change() as txn:
        revise_star(txn, read_input(spark, data_dir, REVISIONS), lookups=data_dir)
        _warn_on_rejected_revisions(store, txn)
    facts = {
        fact.name: read_revised_fact(store, fact).withColumnsRenamed(
            {fact.key: "fact_id", DEATH_COLUMNS[fact.name]: "deaths"}
        )
        for fact in FACTS
    }
    keys = [
        name
        for name in FACT_PERSON.columns
        if name in {dimension.key for dimension in FACT_PERSON.dimensions}
    ]
    return union_tagged(facts, "table_name").select(
        "table_name", "fact_id", "crash_id", "revision_id", *keys, "deaths"
    )


def restate_monthly_deaths(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge revisions, restate the affected months in the stored summary, and return the changes."""
    store = _open_initialized_store(spark, data_dir, output)
    summary.initialize_summary(store)
    raw_revisions_df = read_input(spark, data_dir, REVISIONS)
    with store.change() as txn:
        revisions.merge_revisions(txn, raw_revisions_df)
        changes_df = summary.restate_summary(store, txn, raw_revisions_df)
    return changes_df


def crash_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every crash version with its validity period (SCD Type 2), so past figures can be reproduced."""
    return publish(_versions(spark, data_dir), output, "crash_version_history")


def monthly_deaths_as_of(
    spark: SparkSession, data_dir: str, moment: str = "2024-01-01"
) -> DataFrame:
    """Return the point-in-time monthly summary, applying only revisions made at or before ``moment``."""
    columns = [*summary.GROUP_KEYS, "number_fatalities"]
    revisions_df = read_input(spark, data_dir, REVISIONS).filter(
        col("revised_at") <= lit(moment).cast("timestamp_ntz")
    )
    initial_df = revisions.initial_versions(
        read_input(spark, data_dir, CRASHES), columns
    )
    versions_df = initial_df.unionByName(
        revisions.accepted_versions(revisions_df, columns)
    )
    return summary.monthly_totals(
        revisions.latest_versions(versions_df).filter("NOT withdrawn")
    )


def _warn_on_rejected_revisions(before: Snapshot, after: Snapshot) -> None:
    if rejected_count := after.row_count(revisions.REJECTED_TABLE) - before.row_count(
        revisions.REJECTED_TABLE
    ):
        log.warning(
            "%d revisions failed cleaning; see %s in %s",
            rejected_count,
            revisions.REJECTED_TABLE,
            after.root,
        )


def _open_initialized_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> Store:
    store = open_output(spark, output, "crashes")
    revisions.initialize_crash_table(store, read_input(spark, data_dir, CRASHES))
    return store


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    initial_df = revisions.initial_versions(
        read_input(spark, data_dir, CRASHES), HISTORY_VALUES
    )
    revised_df = revisions.accepted_versions(
        read_input(spark, data_dir, REVISIONS), HISTORY_VALUES
    )
    versions_df = with_row_number_and_lead(
        initial_df.unionByName(revised_df.distinct()),
        key="crash_id",
        order=revisions.PRECEDENCE_COLUMNS,
        number="version_no",
        value="revised_at",
        next_value="valid_to",
        weighed=revised_df,
    )
    return versions_df.selectExpr(
        "crash_id",
        "version_no",
        "revision_id",
        "revised_at AS valid_from",
        "valid_to",
        "withdrawn",
        *HISTORY_VALUES,
    )
