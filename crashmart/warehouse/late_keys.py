"""Late-arriving dimensions: backfill the foreign keys of deaths that were loaded before their crashes.

The person fact is the union of two tables. ``keyed_deaths`` is append-only. ``waiting_deaths`` holds the few rows
with a null foreign key, plus the natural keys needed to resolve it. A backfill reads and rewrites only those rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from crashmart.operators.ordering import number_by_position
from crashmart.operators.sizing import materialize
from crashmart.session import run_concurrently
from crashmart.sources.store import Change
from crashmart.warehouse import dimensions as dims
from crashmart.warehouse.incremental import extend_dimensions
from crashmart.warehouse.model import (
    CRASH_DIMENSIONS,
    DIM_PERSON,
    DIMENSIONS,
    FACT_PERSON,
    FACT_YEAR,
)

log = logging.getLogger(__name__)

RESOLVED_DEATHS = "keyed_deaths"
PENDING_DEATHS = "waiting_deaths"

_DIMENSION_KEYS = [dimension.key for dimension in CRASH_DIMENSIONS]
_NULL_KEY_COUNT_SQL = " + ".join(f"int({key} IS NULL)" for key in _DIMENSION_KEYS)
_COLUMNS = (*FACT_PERSON.columns, "keys_filled", "last_filled_in", FACT_YEAR)


def initialize_person_fact(
    txn: Change, delivery_id: int, raw_people: DataFrame
) -> None:
    """Create the person fact, resolving foreign keys against the current dimension members."""
    members_by_dim, offsets = dims.find_members_and_offsets(raw_people, [DIM_PERSON])
    extend_dimensions(txn, members_by_dim)
    staged_df = dims.stage_records(
        raw_people, "src_row", "crash_id", *dims.natural_keys(DIMENSIONS)
    )
    keyed_df = dims.lookup_surrogate_keys(
        staged_df, {dimension: txn.sized(dimension.name) for dimension in DIMENSIONS}
    )
    numbered_df = number_by_position(keyed_df, "src_row", FACT_PERSON.key, offsets)
    audit_defaults = {
        "keys_filled": lit(0),
        "last_filled_in": lit(None).cast("int"),
        "_filled": lit(0),
    }
    _write_deaths(
        txn,
        delivery_id,
        numbered_df.withColumns(
            {"fatality_count": lit(1), FACT_YEAR: col("year"), **audit_defaults}
        ),
    )


def backfill_keys(txn: Change, delivery_id: int) -> None:
    """Retry the key lookup for pending deaths. Surrogate keys are stable, so already resolved keys do not change."""
    pending_df = (
        txn.read(PENDING_DEATHS)
        .withColumn("_were_null", expr(_NULL_KEY_COUNT_SQL))
        .drop(*_DIMENSION_KEYS)
    )
    keyed_df = dims.lookup_surrogate_keys(
        pending_df,
        {dimension: txn.sized(dimension.name) for dimension in CRASH_DIMENSIONS},
    )
    backfilled_df = keyed_df.withColumn(
        "_filled", col("_were_null") - expr(_NULL_KEY_COUNT_SQL)
    )
    audit_columns = {
        "keys_filled": expr("keys_filled + _filled"),
        "last_filled_in": when(col("_filled") > 0, delivery_id).otherwise(
            col("last_filled_in")
        ),
    }
    _write_deaths(txn, delivery_id, backfilled_df.withColumns(audit_columns))


def _write_deaths(txn: Change, delivery_id: int, deaths_df: DataFrame) -> None:
    metrics = {"keys_filled": "_filled", "keys_still_null": _NULL_KEY_COUNT_SQL}
    materialized = materialize(
        deaths_df,
        **{name: expr(f"ifnull(sum({sql}), 0)") for name, sql in metrics.items()},
    )
    pending_df = materialized.frame.filter(f"{_NULL_KEY_COUNT_SQL} > 0").select(
        *dims.natural_keys(CRASH_DIMENSIONS), *_COLUMNS
    )
    run_concurrently(
        txn.spark,
        lambda: txn.append(
            RESOLVED_DEATHS,
            materialized.frame.filter(f"{_NULL_KEY_COUNT_SQL} = 0").select(*_COLUMNS),
            FACT_YEAR,
        ),
        lambda: txn.write(PENDING_DEATHS, pending_df, "parquet", FACT_YEAR),
    )
    txn.unite(FACT_PERSON.name, RESOLVED_DEATHS, PENDING_DEATHS)
    txn.marks.setdefault("key_counts", []).append(
        {"delivery": delivery_id, **materialized.observed}
    )
    log.info(
        "Delivery %s filled %d keys; %d are still null",
        delivery_id,
        *map(materialized.observed.get, metrics),
    )
