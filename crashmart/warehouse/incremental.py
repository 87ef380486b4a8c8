"""Incremental loads of deliveries into a stored star schema. Surrogate keys never change once assigned."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.ordering import block_offsets, number_by_position
from crashmart.operators.sizing import SizedFrame
from crashmart.session import map_concurrently
from crashmart.sources.store import Change, Store
from crashmart.warehouse import dimensions as dims
from crashmart.warehouse.model import (
    CRASH_DIMENSIONS,
    DIM_PERSON,
    FACT_CRASH,
    FACT_PERSON,
    FACT_YEAR,
    Dimension,
    Fact,
)

log = logging.getLogger(__name__)


def load_delivery(
    store: Store,
    delivery_id: int,
    raw_crashes: DataFrame,
    raw_people: DataFrame | None = None,
    lookups: str | None = None,
) -> bool:
    """Append a delivery's new dimension members and fact rows; return False if it was already loaded.

    Members, fact rows and the load marker are committed atomically, so a failed load is safe to retry.
    Existing fact rows are neither read nor rewritten, so a person fact row keeps a null foreign key
    if its dimension member arrives in a later delivery.

    New locations get population and dwelling counts from the ``lookups`` directory, or nulls if it is omitted.
    """
    if delivery_id in store.marks.get("deliveries", []):
        log.info("Delivery %s is already loaded", delivery_id)
        return False
    with store.change() as txn:
        add_delivery(txn, delivery_id, raw_crashes, raw_people, lookups)
    return True


def add_delivery(
    txn: Change,
    delivery_id: int,
    raw_crashes: DataFrame,
    raw_people: DataFrame | None = None,
    lookups: str | None = None,
) -> None:
    """Perform the writes of :func:`load_delivery` in an open transaction, for jobs that commit other changes too."""
    members_by_dim = dims.find_members(raw_crashes, CRASH_DIMENSIONS)
    if raw_people is not None:
        members_by_dim |= dims.find_members(raw_people, [DIM_PERSON])
    extend_dimensions(txn, members_by_dim, lookups)
    facts = {FACT_CRASH.name: _build_crash_fact_rows(txn, delivery_id, raw_crashes)}
    if raw_people is not None:
        facts[FACT_PERSON.name] = _build_person_fact_rows(txn, delivery_id, raw_people)
    map_concurrently(
        txn.spark, lambda name: txn.append(name, facts[name], FACT_YEAR), facts
    )
    txn.marks.setdefault("deliveries", []).append(delivery_id)


def extend_dimensions(
    txn: Change,
    members_by_dim: Mapping[Dimension, SizedFrame],
    lookups: str | None = None,
    as_they_came: bool = False,
) -> None:
    """Append new members to the stored dimensions. ``as_they_came`` assigns keys in first-seen order, even for dates."""

    def append_new_members(dimension: Dimension) -> None:
        members = members_by_dim[dimension]
        if dimension.name in txn:
            existing_members = txn.sized(dimension.name)
            new_members = join_broadcast_or_salted(
                members.frame,
                existing_members,
                dimension.natural_key,
                "left_anti",
                null_safe=True,
            )
            members = members.reshaped(new_members)
        # Surrogate keys are contiguous, so the stored row count equals the maximum key.
        dimension_spec = (
            replace(dimension, sorted_keys=False) if as_they_came else dimension
        )
        keyed_members = dims.assign_surrogate_keys(
            dimension_spec, members, last_key=txn.row_count(dimension.name)
        )
        df = dims.with_derived_columns(
            keyed_members.frame, [dimension], dimension.columns
        )
        if lookups:
            df = dims.with_area_statistics(df, lookups, dimension.columns)
        txn.append(dimension.name, df.to(dimension.schema))

    map_concurrently(txn.spark, append_new_members, members_by_dim)


def _build_crash_fact_rows(
    txn: Change, delivery_id: int, raw_crashes: DataFrame
) -> DataFrame:
    df = _keyed(txn, FACT_CRASH, raw_crashes, "crash_id", "number_fatalities")
    df = df.withColumns({FACT_CRASH.key: col("crash_id"), "crash_count": lit(1)})
    return df.select(
        "src_row", lit(delivery_id).alias("delivery"), *FACT_CRASH.columns, FACT_YEAR
    )


def _build_person_fact_rows(
    txn: Change, delivery_id: int, raw_people: DataFrame
) -> DataFrame:
    offsets = block_offsets(dims.stage_records(raw_people, "src_row"), "src_row")
    df = number_by_position(
        _keyed(txn, FACT_PERSON, raw_people, "crash_id"), "src_row", "number", offsets
    )
    next_id = col("number") + txn.row_count(FACT_PERSON.name)
    df = df.withColumns({FACT_PERSON.key: next_id, "fatality_count": lit(1)})
    return df.select(
        "src_row", lit(delivery_id).alias("delivery"), *FACT_PERSON.columns, FACT_YEAR
    )


def _keyed(txn: Change, fact: Fact, raw_df: DataFrame, *columns: str) -> DataFrame:
    staged_df = dims.stage_records(
        raw_df, "src_row", *columns, *dims.natural_keys(fact.dimensions)
    )
    staged_df = staged_df.withColumn(FACT_YEAR, col("year"))
    return dims.lookup_surrogate_keys(
        staged_df,
        {dimension: txn.sized(dimension.name) for dimension in fact.dimensions},
    )
