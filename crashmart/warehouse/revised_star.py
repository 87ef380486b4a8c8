"""Apply crash corrections, late additions and withdrawals to the dimensions and both facts of a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct

from crashmart.operators.frames import union_all
from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.members import distinct_members
from crashmart.operators.sizing import SizedFrame, materialize
from crashmart.session import map_concurrently
from crashmart.sources.store import Change, Snapshot
from crashmart.warehouse import dimensions as dims
from crashmart.warehouse import revisions
from crashmart.warehouse.incremental import extend_dimensions
from crashmart.warehouse.model import (
    CRASH_DIMENSIONS,
    FACT_CRASH,
    FACT_PERSON,
    FACT_YEAR,
    SOURCE_COLUMN_NAMES,
    Fact,
)

APPLIED_REVISIONS = "applied_revisions"

_VERSION_COLUMNS = ("crash_id", *revisions.PRECEDENCE_COLUMNS)
_REVISED_COLUMNS = (
    *(dimension.key for dimension in CRASH_DIMENSIONS),
    "revision_id",
    FACT_YEAR,
)


def revise_star(
    txn: Change, raw_revisions: DataFrame, lookups: str | None = None
) -> None:
    """Apply each crash's latest revision, unless it or a later one has already been applied.

    Dimension members are added first and never deleted. The facts are rewritten only if there are new revisions.
    """
    txn.append(revisions.REJECTED_TABLE, revisions.find_new_rejects(txn, raw_revisions))
    new_revisions = _latest_unapplied_revisions(txn, raw_revisions)
    if not new_revisions.rows:
        return
    corrections_df = new_revisions.frame.filter("NOT withdrawn")
    members = distinct_members(
        corrections_df,
        [dimension.natural_key for dimension in CRASH_DIMENSIONS],
        "revision_id",
    )
    extend_dimensions(
        txn, dict(zip(CRASH_DIMENSIONS, members)), lookups, as_they_came=True
    )

    keyed_df = dims.lookup_surrogate_keys(
        new_revisions.frame,
        {dimension: txn.sized(dimension.name) for dimension in CRASH_DIMENSIONS},
    )
    revised_df = keyed_df.withColumnRenamed("year", FACT_YEAR)
    updates = materialize(
        revised_df.select(
            "crash_id", "withdrawn", "number_fatalities", *_REVISED_COLUMNS
        )
    )
    facts = {
        FACT_CRASH.name: _merge_crash_fact_rows(txn, updates),
        FACT_PERSON.name: _merge_person_fact_rows(txn, updates),
    }
    map_concurrently(
        txn.spark,
        lambda name: txn.write(name, facts[name], "parquet", FACT_YEAR),
        facts,
    )
    txn.append(APPLIED_REVISIONS, new_revisions.frame.select(*_VERSION_COLUMNS))


def read_revised_fact(snapshot: Snapshot, fact: Fact) -> DataFrame:
    """Read a stored fact with the ``revision_id`` that last updated each row, or null if it was never revised."""
    df = snapshot.read(fact.name)
    return (
        df
        if "revision_id" in df.columns
        else df.withColumn("revision_id", lit(None).cast("bigint"))
    )


def _latest_unapplied_revisions(
    snapshot: Snapshot, raw_revisions: DataFrame
) -> SizedFrame:
    latest_df = revisions.latest_versions(revisions.accepted_versions(raw_revisions))
    if APPLIED_REVISIONS in snapshot:
        precedence = struct(*revisions.PRECEDENCE_COLUMNS)
        applied_df = (
            snapshot.read(APPLIED_REVISIONS)
            .groupBy("crash_id")
            .agg(F.max(precedence).alias("_applied"))
        )
        latest_df = latest_df.join(applied_df, "crash_id", "left").filter(
            isnull("_applied") | (precedence > col("_applied"))
        )
    return materialize(
        latest_df.drop("_applied").withColumnsRenamed(
            {source: target for target, source in SOURCE_COLUMN_NAMES.items()}
        )
    )


def _merge_crash_fact_rows(snapshot: Snapshot, updates: SizedFrame) -> DataFrame:
    unchanged_df = join_broadcast_or_salted(
        read_revised_fact(snapshot, FACT_CRASH),
        updates.select("crash_id"),
        ["crash_id"],
        "left_anti",
    )
    upserts_df = updates.frame.filter("NOT withdrawn").selectExpr(
        "*", f"crash_id AS {FACT_CRASH.key}", "1 AS crash_count"
    )
    return union_all([unchanged_df, upserts_df]).select(
        *FACT_CRASH.columns, "revision_id", FACT_YEAR
    )


def _merge_person_fact_rows(snapshot: Snapshot, updates: SizedFrame) -> DataFrame:
    nested_updates = updates.reshaped(
        updates.frame.select(
            "crash_id", "withdrawn", struct(*_REVISED_COLUMNS).alias("new")
        )
    )
    joined_df = join_broadcast_or_salted(
        read_revised_fact(snapshot, FACT_PERSON), nested_updates, ["crash_id"], "left"
    )
    revised_df = joined_df.withColumns(
        {
            name: expr(f"IF(new IS NULL, {name}, new.{name})")
            for name in _REVISED_COLUMNS
        }
    )
    return revised_df.filter("withdrawn IS NOT TRUE").select(
        *FACT_PERSON.columns, "revision_id", FACT_YEAR
    )
