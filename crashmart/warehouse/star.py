"""A query interface to the star schema, backed by either stored tables or raw records.

A report requests the columns it needs, as in ``star.people("year", "road_type", "fatality_count")``, and only
the dimensions containing them are joined. This also matters for correctness: a death whose location matches
no crash has a null ``location_id``, and must be excluded only from reports that use the location.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.ordering import number_by_position
from crashmart.operators.sizing import SizedFrame, measure
from crashmart.session import map_concurrently
from crashmart.sources.filesystem import FileSystem
from crashmart.sources.inputs import read_input
from crashmart.sources.store import COMMITS, Change, Snapshot, Store, open_output
from crashmart.warehouse import dimensions as dims
from crashmart.warehouse.csv_folder import CsvFolder
from crashmart.warehouse.model import (
    CRASHES,
    DIM_DATE,
    DIMENSIONS,
    FACT_CRASH,
    FACT_PERSON,
    FACT_YEAR,
    PEOPLE,
    TABLES,
    Dimension,
    Fact,
    Table,
)

Years = tuple[int, int] | None

# SQL expressions for fact columns that do not exist in the source records.
_FACT_VALUES = {"fact_crash_id": "crash_id", "crash_count": "1", "fatality_count": "1"}
_RECORD_MEASURES = ("crash_id", "number_fatalities")


class Star(ABC):
    """A point-in-time view of the eight dimensions and two facts."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def crashes(
        self, *columns: str, years: Years = None, keep_unmatched: bool = False
    ) -> DataFrame:
        """Select columns from the crash fact and its dimensions. See :meth:`people` for the options."""
        return self._described(FACT_CRASH, columns, years, keep_unmatched)

    def people(
        self, *columns: str, years: Years = None, keep_unmatched: bool = False
    ) -> DataFrame:
        """Select columns from the person fact and its dimensions.

        A row is dropped if it has no match in a dimension whose attributes are requested. With
        ``keep_unmatched`` it is kept, and those attributes are null. ``years`` filters to an inclusive
        range; unlike a filter on the result, it is pushed down to the scan and prunes other years' files.
        """
        return self._described(FACT_PERSON, columns, years, keep_unmatched)

    def fully_matched_people(self, *columns: str) -> DataFrame:
        """Select columns for the deaths that have a match in all eight dimensions."""
        return self._select(FACT_PERSON, columns, DIMENSIONS, years=None)

    def table(self, table: Table) -> DataFrame:
        """Return all rows and columns of a table."""
        if isinstance(table, Dimension):
            return self.members(table, *table.columns).frame
        return self._select(table, table.columns, [], years=None)

    def fact_rows(
        self, fact: Fact, columns: Sequence[str], years: Years = None
    ) -> DataFrame:
        """Select fact and dimension columns, keeping unmatched rows and optionally filtering by ``years``."""
        return self._described(fact, columns, years, keep_unmatched=True)

    def key_tables(
        self, dimensions: Sequence[Dimension]
    ) -> dict[Dimension, SizedFrame]:
        """Return each dimension's natural and surrogate keys, for key lookups on new records."""
        self.prepare(dimensions)
        return {dim: self.members(dim, *dim.natural_key, dim.key) for dim in dimensions}

    def prepare(self, tables: Sequence[Table]) -> None:
        """Prepare the tables about to be queried, so that shared work runs only once."""

    @abstractmethod
    def members(self, dimension: Dimension, *columns: str) -> SizedFrame:
        """Select columns from a dimension, one row per member."""

    @abstractmethod
    def is_empty(self, table: Table) -> bool:
        """Return whether a table has no rows."""

    @abstractmethod
    def _select(
        self,
        fact: Fact,
        columns: Sequence[str],
        required_dims: Sequence[Dimension],
        years: Years,
    ) -> DataFrame:
        """Select columns for the fact rows that have a match in each of ``required_dims``.

        ``years`` is only a pruning hint: rows outside the range may be skipped to reduce the scan.
        """

    def _described(
        self, fact: Fact, columns: Sequence[str], years: Years, keep_unmatched: bool
    ) -> DataFrame:
        required_columns = list(dict.fromkeys([*columns, "year"])) if years else columns
        df = self._select(
            fact,
            required_columns,
            [] if keep_unmatched else _dimensions_for_columns(fact, required_columns),
            years,
        )
        return df.filter(col("year").between(*years)).select(*columns) if years else df


class StoredStar(Star):
    """A star schema backed by stored tables. Facts are joined to dimensions by surrogate key."""

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Table], DataFrame],
        read_sized: Callable[[Table], SizedFrame] | None = None,
    ):
        super().__init__(spark)
        self._read = cache(read)
        self._read_sized = cache(
            read_sized or (lambda table: measure(self._read(table)))
        )
        self._date_keys = cache(self._find_date_keys)

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot) -> StoredStar:
        return cls(
            snapshot.spark,
            lambda table: snapshot.read(table.name),
            lambda table: snapshot.sized(table.name),
        )

    @classmethod
    def from_csv_folder(cls, folder: CsvFolder) -> StoredStar:
        return cls(folder.spark, folder.read, folder.sized)

    def members(self, dimension: Dimension, *columns: str) -> SizedFrame:
        return self._read_sized(dimension).select(*columns)

    def is_empty(self, table: Table) -> bool:
        return self._read(table).isEmpty()

    def _select(
        self,
        fact: Fact,
        columns: Sequence[str],
        required_dims: Sequence[Dimension],
        years: Years,
    ) -> DataFrame:
        df = self._read(fact)
        if years and FACT_YEAR in df.columns:
            df = df.filter(col(FACT_YEAR).between(*years))
        elif years:
            df = df.filter(col(DIM_DATE.key).between(*self._date_keys(*years)))
        for dimension in fact.dimensions:
            attributes = [
                column for column in dimension.attributes if column in columns
            ]
            if attributes or dimension in required_dims:
                members = self.members(dimension, dimension.key, *attributes)
                df = join_broadcast_or_salted(
                    df,
                    members,
                    [dimension.key],
                    "inner" if dimension in required_dims else "left",
                )
        return df.select(*columns)

    def _find_date_keys(
        self, first_year: int, last_year: int
    ) -> tuple[int | None, int | None]:
        """Return the min and max date keys of a year range, for early filtering of facts not partitioned by year."""
        dates_df = self._read(DIM_DATE).filter(
            col("year").between(first_year, last_year)
        )
        return tuple(dates_df.agg(F.min(DIM_DATE.key), F.max(DIM_DATE.key)).first())


class RecordStar(Star):
    """A star schema derived from a directory of raw inputs. Only the requested parts are computed.

    ``reported_before`` gives a point-in-time view, using only records reported before that timestamp.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, reported_before: str | None = None
    ):
        super().__init__(spark)
        self._data_dir = data_dir
        cutoff_filter = (
            col("reported_at") < lit(reported_before).cast("timestamp_ntz")
            if reported_before
            else lit(True)
        )
        self._raw = cache(
            lambda source: read_input(spark, data_dir, source).filter(cutoff_filter)
        )
        self._keyed = cache(
            lambda dimension: dims.assign_surrogate_keys(
                dimension, self._found[dimension]
            )
        )
        self._id_offsets: SizedFrame | None = None
        self._found: dict[Dimension, SizedFrame] = {}
        self._finding = threading.Lock()

    def prepare(self, tables: Sequence[Table]) -> None:
        dimensions = [
            dim
            for table in tables
            for dim in (table.dimensions if isinstance(table, Fact) else [table])
        ]
        self._scan_for(dimensions, with_ids=FACT_PERSON in tables)

    def members(self, dimension: Dimension, *columns: str) -> SizedFrame:
        self.prepare([dimension])
        members = (
            self._keyed(dimension)
            if dimension.key in columns
            else self._found[dimension]
        )
        df = dims.with_derived_columns(members.frame, [dimension], columns)
        return members.reshaped(
            dims.with_area_statistics(df, self._data_dir, columns).select(*columns)
        )

    def is_empty(self, table: Table) -> bool:
        # Every valid record has a member in each dimension built from its source, so checking one is enough.
        proxy_dim = next(
            dimension for dimension in DIMENSIONS if dimension.source == table.source
        )
        self.prepare([proxy_dim])
        return self._found[proxy_dim].rows == 0

    def _select(
        self,
        fact: Fact,
        columns: Sequence[str],
        required_dims: Sequence[Dimension],
        years: Years,
    ) -> DataFrame:
        used_dims = [
            dim
            for dim in fact.dimensions
            if dim in required_dims or not set(dim.columns).isdisjoint(columns)
        ]
        # A dimension built from the fact's own source always matches, and its natural key is already
        # on the record. It is joined only for its surrogate key or lookup columns.
        join_dims = [
            dim
            for dim in used_dims
            if dim.source != fact.source or _dimension_only_columns(dim, columns)
        ]
        with_ids = FACT_PERSON.key in columns
        self._scan_for(join_dims, with_ids)

        raw_df = self._raw(fact.source)
        if years and not with_ids:
            raw_df = raw_df.filter(col("year").between(*years))
        measures = [column for column in _RECORD_MEASURES if column in fact.columns]
        df = dims.stage_records(
            raw_df, "src_row", *measures, *dims.natural_keys(used_dims)
        )
        for dimension in join_dims:
            if dimension not in required_dims:
                df = self._join_optional(df, dimension, columns)
        # Assign IDs before the inner joins drop rows, so that a death has the same ID in every result.
        if with_ids:
            df = number_by_position(df, "src_row", FACT_PERSON.key, self._id_offsets)
        for dimension in join_dims:
            if dimension in required_dims:
                df = self._join_required(df, dimension, columns)
        df = dims.with_derived_columns(df, used_dims, columns)
        return df.selectExpr(
            *[f"{_FACT_VALUES.get(column, column)} AS {column}" for column in columns]
        )

    def _scan_for(self, dimensions: Sequence[Dimension], with_ids: bool) -> None:
        """Compute uncached dimension members and, if requested, person fact ID offsets in one pass per input."""

        def scan_source(source: str) -> None:
            missing_dims = [
                dim
                for dim in DIMENSIONS
                if dim in dimensions and dim not in self._found
            ]
            source_dims = [
                dimension for dimension in missing_dims if dimension.source == source
            ]
            if source == PEOPLE and with_ids and self._id_offsets is None:
                members_by_dim, self._id_offsets = dims.find_members_and_offsets(
                    self._raw(source), source_dims
                )
                self._found.update(members_by_dim)
            elif source_dims:
                self._found.update(dims.find_members(self._raw(source), source_dims))

        with self._finding:
            map_concurrently(self.spark, scan_source, (CRASHES, PEOPLE))

    def _join_required(
        self, df: DataFrame, dimension: Dimension, columns: Sequence[str]
    ) -> DataFrame:
        extra_columns = _dimension_only_columns(dimension, columns)
        members = self.members(dimension, *dimension.natural_key, *extra_columns)
        return join_broadcast_or_salted(
            df, members, dimension.natural_key, "inner", null_safe=True
        )

    def _join_optional(
        self, df: DataFrame, dimension: Dimension, columns: Sequence[str]
    ) -> DataFrame:
        extra_columns = _dimension_only_columns(dimension, [dimension.key, *columns])
        members = self.members(dimension, *dimension.natural_key, *extra_columns)
        df = join_broadcast_or_salted(
            df, members, dimension.natural_key, "left", null_safe=True
        )
        if set(dimension.attributes).isdisjoint(columns):
            return df
        is_matched = col(dimension.key).isNotNull()
        return df.withColumns(
            {column: when(is_matched, col(column)) for column in dimension.natural_key}
        )


StarOrPath = Star | str


def open_star(spark: SparkSession, source: StarOrPath) -> Star:
    """Open a star schema from a directory of raw inputs, build or export output, or plain CSV tables."""
    if isinstance(source, Star):
        return source
    names = FileSystem(spark, source).names_in(str(source))
    if COMMITS in names:
        return StoredStar.from_snapshot(Store(spark, source))
    if {name.partition(".")[0] for name in names if name.endswith(".csv")} & {
        table.name for table in TABLES
    }:
        return StoredStar.from_csv_folder(CsvFolder(spark, source))
    return RecordStar(spark, source)


def open_stored_star(
    spark: SparkSession,
    source: StarOrPath,
    tables: Sequence[Table] = TABLES,
    file_format: str = "parquet",
) -> StoredStar:
    """Like :func:`open_star`, but first materialize a star schema backed by raw inputs in a work directory."""
    star = open_star(spark, source)
    if isinstance(star, StoredStar):
        return star
    store = open_output(spark, None, "star")
    with store.change() as txn:
        write_star(star, txn, tables, file_format)
    return StoredStar.from_snapshot(store)


def store_key_tables(
    spark: SparkSession, source: StarOrPath, dimensions: Sequence[Dimension]
) -> StoredStar:
    """Store only the dimensions' natural and surrogate keys, which is enough for key lookups on new records."""
    key_tables = open_star(spark, source).key_tables(dimensions)
    store = open_output(spark, None, "keys")
    with store.change() as txn:
        txn.write_all(
            {dimension.name: members.frame for dimension, members in key_tables.items()}
        )
    return StoredStar.from_snapshot(store)


def write_star(
    star: Star,
    txn: Change,
    tables: Sequence[Table] = TABLES,
    file_format: str = "parquet",
    row_limit: int | None = None,
) -> None:
    """Write the dimensions, then the facts. Parquet facts are partitioned by year.

    ``row_limit`` caps the rows written per table, keeping those with the lowest primary keys.
    """

    def write_table(table: Table) -> None:
        partition_column = (
            FACT_YEAR if isinstance(table, Fact) and file_format == "parquet" else None
        )
        if partition_column:
            df = star.fact_rows(table, [*table.columns, "year"]).withColumnRenamed(
                "year", partition_column
            )
        else:
            df = star.table(table)
        output_df = df if row_limit is None else df.orderBy(table.key).limit(row_limit)
        txn.write(table.name, output_df, file_format, partition_column)

    star.prepare(tables)
    for table_type in (Dimension, Fact):
        map_concurrently(
            star.spark,
            write_table,
            [table for table in tables if isinstance(table, table_type)],
        )


def _dimensions_for_columns(fact: Fact, columns: Sequence[str]) -> list[Dimension]:
    return [
        dimension
        for dimension in fact.dimensions
        if not set(dimension.attributes).isdisjoint(columns)
    ]


def _dimension_only_columns(dimension: Dimension, columns: Sequence[str]) -> list[str]:
    """Return the requested columns that are available only by joining the dimension."""
    return [
        column for column in (dimension.key, *dimension.looked_up) if column in columns
    ]
