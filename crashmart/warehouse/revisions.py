"""The stored table of current crashes, and the revisions that correct, add and withdraw them.

A crash's current version is its latest revision, or its initial row if it has none. Taking the maximum makes
merges order-independent and idempotent, provided withdrawals are retained as tombstones.

A merge appends the batch's latest revision per crash to ``recent_revisions``, at a cost that depends only on the
batch. This changelog is merged with ``settled_crashes`` on read, and compacted into it once it grows too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crashmart.operators.frames import union_all
from crashmart.operators.ordering import latest_per_key
from crashmart.sources.inputs import CRASH_VALUE_COLUMNS
from crashmart.sources.store import Change, Snapshot, Store
from crashmart.warehouse.cleaning import clean_records, rejects, select_cleaning_inputs
from crashmart.warehouse.dimensions import stage_records

BASE_TABLE = "settled_crashes"
CHANGELOG_TABLE = "recent_revisions"
REJECTED_TABLE = "rejected_revisions"

VALUE_COLUMNS = tuple(CRASH_VALUE_COLUMNS)
PRECEDENCE_COLUMNS = ("revised_at", "revision_id")

_VERSION_COLUMNS = ("crash_id", "revision_id", "revised_at", "withdrawn")
# Compaction rewrites the whole table, so defer it until the changelog-to-base row ratio or batch threshold is hit.
_COMPACTION_RATIO = 0.2
_COMPACTION_BATCH_THRESHOLD = 256


def latest_crashes(
    raw_crashes: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Deduplicate cleaned records by non-null ``crash_id``, keeping the last one in source order."""
    staged_df = stage_records(raw_crashes, "crash_id", "src_row", *columns).filter(
        "crash_id IS NOT NULL"
    )
    return latest_per_key(staged_df, ["crash_id"], ["src_row"]).drop("src_row")


def initial_versions(
    raw_crashes: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return :func:`latest_crashes` as versions with null precedence columns, which sort before any revision."""
    return latest_crashes(raw_crashes, columns).selectExpr(
        "crash_id",
        "CAST(NULL AS BIGINT) AS revision_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS revised_at",
        "false AS withdrawn",
        *columns,
    )


def accepted_versions(
    raw_revisions: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return the revisions that pass cleaning, plus withdrawals with null value columns. Duplicates are kept."""
    input_df = select_cleaning_inputs(
        raw_revisions.filter("NOT withdrawn"), [*_VERSION_COLUMNS, *columns]
    )
    corrections_df = clean_records(input_df, untouched=_VERSION_COLUMNS).select(
        *_VERSION_COLUMNS, *columns
    )
    return union_all(
        [corrections_df, raw_revisions.filter("withdrawn").select(*_VERSION_COLUMNS)]
    )


def latest_versions(versions_df: DataFrame) -> DataFrame:
    return latest_per_key(versions_df, ["crash_id"], PRECEDENCE_COLUMNS)


def initialize_crash_table(store: Store, raw_crashes: DataFrame) -> None:
    """Write the initial crash versions to the base table, unless it already exists."""
    if BASE_TABLE not in store:
        with store.change() as txn:
            txn.write(BASE_TABLE, initial_versions(raw_crashes))


def merge_revisions(
    txn: Change, raw_revisions: DataFrame, force_compaction: bool = False
) -> None:
    """Merge a batch of revisions and quarantine those that fail cleaning. ``force_compaction`` compacts immediately."""
    accepted_df = latest_versions(accepted_versions(raw_revisions))
    txn.append_all(
        {
            CHANGELOG_TABLE: accepted_df,
            REJECTED_TABLE: find_new_rejects(txn, raw_revisions),
        }
    )
    txn.marks["merges"] = txn.marks.get("merges", 0) + 1
    ratio_exceeded = txn.row_count(CHANGELOG_TABLE) > _COMPACTION_RATIO * txn.row_count(
        BASE_TABLE
    )
    if (
        force_compaction
        or ratio_exceeded
        or txn.marks["merges"] % _COMPACTION_BATCH_THRESHOLD == 0
    ):
        txn.write(BASE_TABLE, _current_versions(txn))
        txn.drop(CHANGELOG_TABLE)


def find_new_rejects(snapshot: Snapshot, raw_revisions: DataFrame) -> DataFrame:
    """Return the distinct revisions that fail cleaning and are not yet in the rejected table."""
    rejected_df = rejects(raw_revisions.filter("NOT withdrawn")).distinct()
    return (
        rejected_df.join(snapshot.read(REJECTED_TABLE), "revision_id", "left_anti")
        if REJECTED_TABLE in snapshot
        else rejected_df
    )


def rejected_revisions(snapshot: Snapshot) -> DataFrame:
    """Return the distinct revisions that failed cleaning during merges, with their rejection reasons."""
    return snapshot.read(REJECTED_TABLE)


def current_crashes(snapshot: Snapshot) -> DataFrame:
    """Return one row per crash that is not withdrawn. ``revision_id`` is null if it was never revised."""
    return (
        _current_versions(snapshot)
        .filter("NOT withdrawn")
        .select("crash_id", "revision_id", *VALUE_COLUMNS)
    )


def _current_versions(snapshot: Snapshot) -> DataFrame:
    base_df = snapshot.read(BASE_TABLE)
    if CHANGELOG_TABLE not in snapshot:
        return base_df
    changelog = snapshot.sized(CHANGELOG_TABLE)
    # These joins have no key skew: a crash has one base row and at most one changelog row per batch.
    revised_ids = changelog.select("crash_id").hinted()
    unchanged_df = base_df.join(revised_ids, "crash_id", "left_anti")
    prior_revisions_df = base_df.filter("revision_id IS NOT NULL").join(
        revised_ids, "crash_id", "left_semi"
    )
    return unchanged_df.unionByName(
        latest_versions(prior_revisions_df.unionByName(changelog.frame))
    )
