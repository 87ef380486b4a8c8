"""Interval join of person and crash reports from two independent feeds.

Late data must still match, so a stream-stream join could never evict state, and it would send all reports
of a heavily reported crash to one task. The reports are stored in tables instead. Each batch reads only
the time buckets that can contain matches, and uses salted joins to handle skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.streaming import StreamingQuery

from crashmart.operators.frames import union_all
from crashmart.operators.joins import join_salted
from crashmart.session import run_concurrently
from crashmart.sources.store import Change
from crashmart.streaming.feeds import Feed, start_job
from crashmart.streaming.history import (
    DAY,
    SECOND,
    TIME_BUCKET_MICROS,
    reported_at_micros,
    recall,
    append_history,
    materialize_batch,
    time_bucket_start,
)
from crashmart.warehouse.dimensions import stage_records
from crashmart.warehouse.model import CRASHES, PEOPLE

PAIRS = "pairs"
REPORTS = "reports"

# How long before or after a crash report a matching person report may be filed. The bounds sum to one time bucket.
BEFORE, AFTER = 1 * DAY, 30 * DAY

# The join key includes the time bucket so that reports of one crash filed years apart are never compared.
_JOIN_KEY = ["crash_id", "stretch"]


def match_people_to_crashes(
    spark: SparkSession,
    people: Feed,
    crashes: Feed,
    output: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Join person and crash reports on crash ID within the join interval, and append the matches to ``pairs``."""
    stream_df = union_all(
        [
            _prepare_reports(
                people.read(spark, PEOPLE), "person_src_row", "age", "road_user"
            ),
            _prepare_reports(
                crashes.read(spark, CRASHES),
                "crash_src_row",
                "state",
                "number_fatalities",
            ),
        ]
    )
    return start_job(stream_df, output, _join_batch, poll_interval)


def _prepare_reports(raw_df: DataFrame, origin: str, *columns: str) -> DataFrame:
    staged_df = stage_records(
        raw_df, "src_row", "crash_id", "reported_at", *columns
    ).dropna(subset=["crash_id", "reported_at"])
    return staged_df.withColumnRenamed("src_row", origin)


def _join_batch(batch: DataFrame, change: Change) -> None:
    """Write the pairs whose last-arriving report is in this batch, so each pair is emitted exactly once."""
    incoming, time_buckets = materialize_batch(batch)
    candidate_buckets = [
        bucket + offset
        for bucket in time_buckets
        for offset in (-TIME_BUCKET_MICROS, 0, TIME_BUCKET_MICROS)
    ]
    history_df = recall(change, REPORTS, candidate_buckets, like=incoming.frame)
    *pair_dfs, _ = run_concurrently(
        change.spark,
        lambda: _join_within_interval(
            _select_person_reports(history_df.unionByName(incoming.frame)),
            _crashes(incoming.frame),
        ),
        lambda: _join_within_interval(
            _select_person_reports(incoming.frame), _crashes(history_df)
        ),
        lambda: append_history(change, REPORTS, incoming.frame),
    )
    change.append(PAIRS, union_all(pair_dfs))


def _select_person_reports(reports: DataFrame) -> DataFrame:
    event_time = reported_at_micros()
    return reports.filter("person_src_row IS NOT NULL").select(
        "crash_id",
        time_bucket_start(event_time).alias("stretch"),
        "person_src_row",
        event_time.alias("person_micros"),
        "age",
        "road_user",
    )


def _crashes(reports: DataFrame) -> DataFrame:
    """Explode each crash report into the two adjacent time buckets that can contain matching person reports."""
    event_time = reported_at_micros()
    first_bucket = time_bucket_start(event_time - BEFORE)
    return reports.filter("crash_src_row IS NOT NULL").select(
        "crash_id",
        explode(array(first_bucket, first_bucket + TIME_BUCKET_MICROS)).alias(
            "stretch"
        ),
        "crash_src_row",
        event_time.alias("crash_micros"),
        "state",
        "number_fatalities",
    )


def _join_within_interval(people: DataFrame, crashes: DataFrame) -> DataFrame:
    joined_df = join_salted(people, crashes, _JOIN_KEY, "inner", many_to_many=True)
    lag_expr = "(person_micros - crash_micros)"
    return joined_df.filter(f"{lag_expr} BETWEEN {-BEFORE} AND {AFTER}").selectExpr(
        "person_src_row",
        "crash_src_row",
        "crash_id",
        f"{lag_expr} div {SECOND} AS lag_seconds",
        "state",
        "number_fatalities",
        "age",
        "road_user",
    )
