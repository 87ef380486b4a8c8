"""Streaming jobs that each update stored tables from a single feed.

Records can arrive months late and must still be processed, so no job sets a watermark. Each returns its
running query.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from crashmart.operators.frames import literal_frame
from crashmart.operators.joins import anti_join_rows
from crashmart.sources.inputs import CRASH_VALUE_COLUMNS, read_input
from crashmart.sources.store import Change, Store
from crashmart.streaming import history
from crashmart.streaming.feeds import Feed, start_job
from crashmart.warehouse import revisions
from crashmart.warehouse.dimensions import (
    lookup_surrogate_keys,
    natural_keys,
    stage_records,
)
from crashmart.warehouse.model import (
    CRASH_DIMENSIONS,
    CRASHES,
    DIM_PERSON,
    DIMENSIONS,
    FACT_PERSON,
    PEOPLE,
    REVISIONS,
)
from crashmart.warehouse.star import StarOrPath, open_star

log = logging.getLogger(__name__)

FATALITIES = "fatalities"
BATCH_COUNTS = "batch_counts"
MONTHLY_DEATHS = "monthly_deaths"
DISTINCT_CRASHES = "distinct_crashes"

# The monthly summary has one row per month and state, regardless of input volume.
_SUMMARY_PARTITIONS = 4


def load_fatalities(
    spark: SparkSession,
    people: Feed,
    star: StarOrPath,
    output: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming person records, look up their surrogate keys in ``star``, and append them to ``fatalities``.

    Age, gender and road user stay denormalized, because a feed can contain combinations that are not yet in
    a stored dimension. The ``batch_counts`` table records how many rows each batch kept and dropped.
    """
    key_tables = open_star(spark, star).key_tables(CRASH_DIMENSIONS)
    foreign_keys = [
        name
        for name in FACT_PERSON.columns
        if name in {dimension.key for dimension in key_tables}
    ]

    def append_batch(batch: DataFrame, change: Change) -> None:
        keyed_df = lookup_surrogate_keys(
            stage_records(batch, "src_row", "crash_id", *natural_keys(DIMENSIONS)),
            key_tables,
        )
        previous_count = change.row_count(FATALITIES)
        change.append(
            FATALITIES,
            keyed_df.select(
                "src_row", "crash_id", *foreign_keys, *DIM_PERSON.natural_key
            ),
        )
        appended_count = change.row_count(FATALITIES) - previous_count
        batch_metrics = (
            change.marks["batch_id"],
            appended_count,
            batch.count() - appended_count,
        )
        log.info("Batch %d: kept %d rows, dropped %d", *batch_metrics)
        change.append(
            BATCH_COUNTS,
            literal_frame(
                spark, [batch_metrics], "batch_id bigint, kept bigint, dropped bigint"
            ),
        )

    return start_job(
        people.read(spark, PEOPLE).drop("notes", "reported_at"),
        output,
        append_batch,
        poll_interval,
    )


def monthly_deaths(
    spark: SparkSession, people: Feed, output: str, poll_interval: str | None = None
) -> StreamingQuery:
    """Aggregate incoming person records into death counts by month and state in ``monthly_deaths``."""
    group_keys = ("year", "month", "state")
    deaths_df = (
        stage_records(
            people.read(spark, PEOPLE), *group_keys, "time_of_day", "reported_at"
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("deaths"),
            count_if(col("time_of_day") == "Night").alias("night_deaths"),
            F.max("reported_at").alias("last_reported_at"),
        )
    )
    return start_job(
        deaths_df,
        output,
        lambda summary_df, change: change.write(MONTHLY_DEATHS, summary_df),
        poll_interval,
        output_mode="complete",
        settings={"spark.sql.shuffle.partitions": _SUMMARY_PARTITIONS},
    )


def distinct_crashes(
    spark: SparkSession, crashes: Feed, output: str, poll_interval: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate crash reports into ``distinct_crashes``, however late a duplicate arrives.

    Batches are deduplicated against the target table, which avoids unbounded streaming state. Duplicates
    share the same ``reported_at``, so each batch reads only the time buckets it covers.
    Read the table with :func:`crashmart.streaming.history.read_full_history`.
    """
    reports_df = stage_records(
        crashes.read(spark, CRASHES), "crash_id", "reported_at", *CRASH_VALUE_COLUMNS
    )
    return start_job(
        reports_df.filter("crash_id IS NOT NULL"),
        output,
        _append_deduplicated,
        poll_interval,
    )


def apply_revisions(
    spark: SparkSession,
    feed: Feed,
    data_dir: str,
    output: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Merge incoming revisions into the stored crash table, which is initialized from ``data_dir``.

    Read the table with :func:`crashmart.warehouse.revisions.current_crashes`.
    """
    revisions.initialize_crash_table(
        Store(spark, output), read_input(spark, data_dir, CRASHES)
    )
    revisions_df = feed.read(spark, REVISIONS)
    return start_job(
        revisions_df,
        output,
        lambda batch, change: revisions.merge_revisions(change, batch),
        poll_interval,
    )


def _append_deduplicated(batch: DataFrame, change: Change) -> None:
    incoming, time_buckets = history.materialize_batch(batch.distinct())
    new_df = anti_join_rows(
        incoming,
        history.recall(change, DISTINCT_CRASHES, time_buckets, like=incoming.frame),
    )
    history.append_history(change, DISTINCT_CRASHES, new_df)
