"""Extract dimension members from raw records, assign surrogate keys, and join those keys back to the records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, min_by

from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.members import distinct_members
from crashmart.operators.ordering import (
    position_block_id,
    number_rows,
    offsets_from_counts,
)
from crashmart.operators.sizing import SizedFrame
from crashmart.sources.inputs import read_input
from crashmart.sources.lookups import parse_dwelling_counts, parse_population_tables
from crashmart.warehouse.cleaning import clean_records, select_cleaning_inputs
from crashmart.warehouse.model import SOURCE_COLUMN_NAMES, Dimension

LOCAL_AREA_SHEET = "Table 1"
REMOTENESS_SHEET = "Table 3"

# Maps each population column of the location dimension to its source sheet and join key.
_POPULATION_LOOKUPS = {
    "population_2023_lga": (LOCAL_AREA_SHEET, "lga_name"),
    "population_2023_remoteness": (REMOTENESS_SHEET, "remoteness_area"),
}


def stage_records(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Clean raw records and select ``columns``, given by either their source or warehouse names."""
    source_columns = {
        column: SOURCE_COLUMN_NAMES.get(column, column) for column in columns
    }
    cleaned_df = clean_records(
        select_cleaning_inputs(raw_df, list(source_columns.values()))
    )
    return cleaned_df.selectExpr(
        *[f"{source} AS {column}" for column, source in source_columns.items()]
    )


def natural_keys(dimensions: Iterable[Dimension]) -> list[str]:
    return [column for dimension in dimensions for column in dimension.natural_key]


def find_members(
    raw_df: DataFrame, dimensions: Sequence[Dimension]
) -> dict[Dimension, SizedFrame]:
    """Return each dimension's distinct natural keys in the cleaned records, with the first source row of each."""
    staged_df = stage_records(raw_df, "src_row", *natural_keys(dimensions))
    members = distinct_members(
        staged_df, [dimension.natural_key for dimension in dimensions], "src_row"
    )
    return dict(zip(dimensions, members))


def find_members_and_offsets(
    raw_df: DataFrame, dimensions: Sequence[Dimension]
) -> tuple[dict[Dimension, SizedFrame], SizedFrame]:
    """Like :func:`find_members`, but also compute the block offsets for row numbering in the same pass."""
    staged_df = stage_records(raw_df, "src_row", *natural_keys(dimensions)).select(
        "*", position_block_id("src_row")
    )
    *members, block_counts = distinct_members(
        staged_df,
        [*[dimension.natural_key for dimension in dimensions], ["_block"]],
        "src_row",
    )
    return dict(zip(dimensions, members)), offsets_from_counts(block_counts)


def assign_surrogate_keys(
    dimension: Dimension, members: SizedFrame, last_key: int = 0
) -> SizedFrame:
    """Assign consecutive surrogate keys starting after ``last_key``, independent of physical row order."""
    order_by = (
        [asc_nulls_last(name) for name in dimension.natural_key]
        if dimension.sorted_keys
        else ["first_seen"]
    )
    numbered_df = number_rows(members, order_by, "_number")
    key_expr = f"CAST(_number + {last_key} AS INT) AS {dimension.key}"
    return members.reshaped(numbered_df.selectExpr(key_expr, *dimension.natural_key))


def with_derived_columns(
    df: DataFrame, dimensions: Iterable[Dimension], columns: Sequence[str]
) -> DataFrame:
    """Add the requested columns that are derived from a natural key, such as the age group."""
    derived_columns = {
        name: derive(col(source))
        for dimension in dimensions
        for name, (derive, source) in dimension.derived.items()
        if name in columns
    }
    return df.withColumns(derived_columns) if derived_columns else df


def with_area_statistics(
    locations_df: DataFrame, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Enrich locations with the requested columns from the population sheets and the dwelling report.

    Area names must match exactly. Lookups are deduplicated by name, keeping the first row, so joins never add rows.
    """
    spark = locations_df.sparkSession
    if population_columns := [
        column for column in _POPULATION_LOOKUPS if column in columns
    ]:
        populations_df = parse_population_tables(
            read_input(spark, data_dir, "population_sheets")
        )
        deduplicated_df = populations_df.groupBy("sheet_name", "area_name").agg(
            min_by("population_2023", "row_no").alias("figure")
        )
        for column in population_columns:
            sheet, join_key = _POPULATION_LOOKUPS[column]
            lookup_df = (
                deduplicated_df.filter(col("sheet_name") == sheet)
                .drop("sheet_name")
                .toDF(join_key, column)
            )
            locations_df = locations_df.join(lookup_df, join_key, "left")
    if "dwelling_records" in columns:
        dwellings_by_lga = parse_dwelling_counts(
            read_input(spark, data_dir, "dwelling_report")
        ).groupBy("lga_name")
        lookup_df = dwellings_by_lga.agg(
            min_by("dwelling_records", "line_no").alias("dwelling_records")
        )
        locations_df = locations_df.join(lookup_df, "lga_name", "left")
    return locations_df


def lookup_surrogate_keys(
    df: DataFrame, dimensions: Mapping[Dimension, SizedFrame]
) -> DataFrame:
    """Add each dimension's surrogate key to staged records with a null-safe join. Unmatched rows get a null key."""
    for dimension, members in dimensions.items():
        key_lookup = members.select(*dimension.natural_key, dimension.key)
        df = join_broadcast_or_salted(
            df, key_lookup, dimension.natural_key, "left", null_safe=True
        )
    return df
