"""Register the warehouse as typed tables in the session catalog so SQL tools can query it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashmart.functions.text import quote_name
from crashmart.operators.sizing import SizedFrame, measure, size_metrics
from crashmart.sources.filesystem import FileSystem
from crashmart.warehouse.model import TABLES, Table
from crashmart.warehouse.star import StoredStar


class CatalogWarehouse:
    """The ten warehouse tables in one database. They are external, so dropping one does not delete its files."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self._database = quote_name(database)
        # Appended (rows, bytes), tracked only for tables this instance created, where that is their full size.
        self._sizes: dict[Table, tuple[int, int]] = {}

    def name_of(self, table: Table) -> str:
        return f"{self._database}.{table.name}"

    def drop_tables(self) -> None:
        """Drop the tables that exist, facts first."""
        if self.spark.catalog.databaseExists(self._database):
            for table in reversed(TABLES):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(table)}")
        self._sizes.clear()

    def create_tables(self, location: str) -> None:
        """Create any missing tables, dimensions first, with their files under the new directory ``location``."""
        fs = FileSystem(self.spark, location)
        location = fs.qualified(location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION :path",
            {"path": location},
        )
        for table in TABLES:
            if not self.spark.catalog.tableExists(self.name_of(table)):
                fs.make_folder(f"{location}/{table.name}")
                columns_ddl = ", ".join(
                    f"{name} {sql_type}" for name, sql_type in table.types.items()
                )
                self.spark.sql(
                    f"CREATE TABLE {self.name_of(table)} ({columns_ddl}) USING parquet LOCATION :path",
                    {"path": f"{location}/{table.name}"},
                )
                self._sizes[table] = (0, 0)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name. Missing columns and NaN values are written as null."""
        if undeclared_columns := [
            name for name in df.columns if name not in table.columns
        ]:
            raise ValueError(
                f"{table.name} has no column {', '.join(undeclared_columns)}"
            )
        exprs = dict.fromkeys(table.columns, "NULL")
        for name, data_type in df.dtypes:
            exprs[name] = (
                f"nanvl({name}, NULL)" if data_type in ("float", "double") else name
            )
        aligned_df = df.select(
            *[F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]
        )
        observation = Observation()
        aligned_df.observe(observation, *size_metrics(aligned_df)).write.insertInto(
            self.name_of(table)
        )
        if table in self._sizes:
            row_count, size_bytes = self._sizes[table]
            self._sizes[table] = (
                row_count + observation.get["rows"],
                size_bytes + observation.get["bytes"],
            )

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.name_of(table))

    def sized(self, table: Table) -> SizedFrame:
        return (
            SizedFrame(self.read(table), *self._sizes[table])
            if table in self._sizes
            else measure(self.read(table))
        )

    def star(self) -> StoredStar:
        return StoredStar(self.spark, self.read, self.sized)
