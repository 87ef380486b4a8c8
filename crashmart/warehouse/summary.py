"""The published summary of crashes and deaths per month and state, stored alongside the current crashes table.

It is versioned by ``edition``. Each version holds only the changed months, and reads use each month's latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from crashmart.operators.frames import union_all
from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.sizing import materialize
from crashmart.sources.store import Change, Snapshot, Store
from crashmart.warehouse.revisions import current_crashes

MONTHLY_SUMMARY = "monthly_summary"
PERIOD_KEYS = ("year", "month")
GROUP_KEYS = (*PERIOD_KEYS, "state")


def monthly_totals(crashes_df: DataFrame) -> DataFrame:
    total_deaths = coalesce(F.sum("number_fatalities"), lit(0))
    return crashes_df.groupBy(*GROUP_KEYS).agg(
        count("*").alias("crashes"), total_deaths.alias("deaths")
    )


def initialize_summary(store: Store) -> None:
    """Write the first version of the summary, unless one already exists."""
    if MONTHLY_SUMMARY not in store:
        with store.change() as txn:
            _append_summary_version(txn, monthly_totals(current_crashes(store)))


def current_summary(snapshot: Snapshot) -> DataFrame:
    versions_df = snapshot.read(MONTHLY_SUMMARY).withColumn(
        "newest", F.max("edition").over(Window.partitionBy(*PERIOD_KEYS))
    )
    return versions_df.filter("edition = newest AND crashes > 0").select(
        *GROUP_KEYS, "crashes", "deaths"
    )


def restate_summary(
    previous_snapshot: Snapshot, txn: Change, raw_revisions: DataFrame
) -> DataFrame:
    """After a revision merge, append a summary version for the changed months and return the changes."""
    published_df = current_summary(previous_snapshot)
    if previous_snapshot.marks["merges_summarized"] == previous_snapshot.marks.get(
        "merges", 0
    ):
        # Aggregate only the revised crashes: subtract them from their old group and add them to their new one.
        revised_ids = materialize(raw_revisions.select("crash_id").distinct()).hinted()
        old_df, new_df = (
            current_crashes(snapshot).join(revised_ids, "crash_id", "left_semi")
            for snapshot in (previous_snapshot, txn)
        )
        after_dfs = [
            published_df,
            monthly_totals(old_df).selectExpr(*GROUP_KEYS, "-crashes", "-deaths"),
            monthly_totals(new_df),
        ]
    else:
        after_dfs = [monthly_totals(current_crashes(txn))]

    combined_df = union_all(
        [published_df.toDF(*GROUP_KEYS, "crashes_before", "deaths_before")]
        + [df.toDF(*GROUP_KEYS, "crashes_after", "deaths_after") for df in after_dfs]
    )
    measures = ("crashes_before", "crashes_after", "deaths_before", "deaths_after")
    totals = materialize(
        combined_df.groupBy(*GROUP_KEYS).agg(
            *[expr(f"ifnull(sum({name}), 0) AS {name}") for name in measures]
        )
    )
    changed_df = totals.frame.filter(
        "crashes_after != crashes_before OR deaths_after != deaths_before"
    )
    # A group that became empty is written with 0 crashes, as a tombstone that hides its earlier versions.
    affected_months_df = join_broadcast_or_salted(
        totals.frame,
        totals.reshaped(changed_df.select(*PERIOD_KEYS)),
        PERIOD_KEYS,
        "left_semi",
        null_safe=True,
    )
    _append_summary_version(
        txn,
        affected_months_df.selectExpr(
            *GROUP_KEYS, "crashes_after AS crashes", "deaths_after AS deaths"
        ),
    )
    return changed_df.withColumn("deaths_change", expr("deaths_after - deaths_before"))


def _append_summary_version(txn: Change, totals_df: DataFrame) -> None:
    txn.marks["edition"] = txn.marks.get("edition", 0) + 1
    txn.marks["merges_summarized"] = txn.marks.get("merges", 0)
    txn.append(
        MONTHLY_SUMMARY, totals_df.withColumn("edition", lit(txn.marks["edition"]))
    )
