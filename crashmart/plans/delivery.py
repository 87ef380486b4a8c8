"""Validation and load jobs for a folder of externally delivered CSV files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from crashmart.operators.baskets import basket_items
from crashmart.operators.frames import literal_frame, union_all
from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.sizing import materialize
from crashmart.plans.mining import FeatureSet
from crashmart.plans.reports import save_reports
from crashmart.plans.star import WIDE_COLUMNS
from crashmart.plans.user_sql import register_views
from crashmart.session import map_concurrently, run_concurrently
from crashmart.sources.csv_lines import CsvFiles
from crashmart.sources.files import read_csv_lines
from crashmart.sources.store import open_output
from crashmart.warehouse import constraints
from crashmart.warehouse.catalog import CatalogWarehouse
from crashmart.warehouse.csv_folder import LINEAGE_COLUMNS, CsvFolder
from crashmart.warehouse.model import DIMENSIONS, FACT_PERSON, FACTS, TABLES, Table
from crashmart.warehouse.star import StoredStar, write_star

log = logging.getLogger(__name__)

LOAD_REPORT = "load_report"
INVALID_FIELDS = "invalid_fields"
APPENDED_FILES = "appended_files"
EXCLUDED_RECORDS = "left_out_records"


def warehouse_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str = "crash_warehouse",
) -> DataFrame:
    """Recreate the ten typed tables of a catalog database from CSV files, export them and run the reports.

    Each file loads in full or not at all, and a failed file does not abort the job. Returns the load status of
    each file; the stored ``load_report`` also includes the reason for each failure.
    """
    files = CsvFiles(read_csv_lines(spark, folder))
    warehouse = CatalogWarehouse(spark, database)
    store = open_output(spark, output, "refresh")
    with store.change(from_empty=True) as transaction:
        warehouse.drop_tables()
        warehouse.create_tables(f"{transaction.folder}/tables")
        dimension_results = _load_valid_files(files, warehouse, DIMENSIONS)
        fact_results = _load_valid_files(
            files, warehouse, FACTS, {dim: warehouse.sized(dim) for dim in DIMENSIONS}
        )
        star = warehouse.star()
        run_concurrently(
            spark,
            lambda: write_star(
                star,
                transaction,
                [table for table in TABLES if warehouse.sized(table).rows],
                "csv",
            ),
            lambda: save_reports(star, transaction),
            lambda: transaction.write(
                LOAD_REPORT,
                _build_load_report(dimension_results.unionByName(fact_results)),
            ),
        )
    log.info("The fate of each file is in %s", store.paths(LOAD_REPORT)[0])
    return store.read(LOAD_REPORT).drop("fault")


def append_fact_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the delivered person fact files to a typed table by column name, and return the table.

    Records with an invalid field are rejected and reported in ``invalid_fields``; keys are not validated. Previously
    appended file names are skipped, so the load is idempotent and files can be batched in any way.
    """
    store = open_output(spark, output, "appended-facts")
    lines = read_csv_lines(spark, folder, ["fact_csv_lines"]).filter(
        col("file_name").startswith(FACT_PERSON.name)
    )
    if APPENDED_FILES in store:
        lines = join_broadcast_or_salted(
            lines, store.sized(APPENDED_FILES), ["file_name"], "left_anti"
        )
    files = CsvFiles(lines)
    new_rows_by_table = {
        FACT_PERSON.name: constraints.valid_records(files, FACT_PERSON),
        INVALID_FIELDS: constraints.find_invalid_fields(files, [FACT_PERSON]),
        APPENDED_FILES: files.headers.select("file_name"),
    }
    with store.change() as transaction:
        transaction.append_all(new_rows_by_table)
    if invalid_count := store.row_count(INVALID_FIELDS):
        log.warning(
            "%d fields could not take their declared type; see %s in %s",
            invalid_count,
            INVALID_FIELDS,
            store.root,
        )
    return store.read(FACT_PERSON.name)


def infer_csv_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of the CSV files in a folder, and register each table as a temporary view.

    Inference scans every value, so a single outlier can change a column's type.
    """
    files = CsvFiles(read_csv_lines(spark, folder))
    schemas = materialize(files.inferred_schemas()).frame
    files.register_tables(schemas)
    return schemas.drop("position")


def open_csv_star(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read another tool's CSV star schema by header name, and denormalize it into death records for mining.

    The ten typed tables are registered as temporary views, and excluded records are written to
    ``left_out_records``. Returns each death that matches all eight dimensions, as delivered and with its basket.
    The report and mining jobs accept the same folder as their source.
    """
    csv_folder = CsvFolder(spark, folder)
    map_concurrently(spark, csv_folder.sized, DIMENSIONS)
    star = StoredStar.from_csv_folder(csv_folder)
    register_views(star)
    store = open_output(spark, output, "csv-star")
    with store.change() as transaction:
        transaction.write(EXCLUDED_RECORDS, csv_folder.left_out())
    if error_count := store.row_count(EXCLUDED_RECORDS):
        log.warning(
            "Records were left out for %d faults; see %s",
            error_count,
            store.paths(EXCLUDED_RECORDS)[0],
        )
    deaths = star.fully_matched_people(
        *LINEAGE_COLUMNS, *WIDE_COLUMNS[:2], "fatality_count", *WIDE_COLUMNS[2:]
    )
    return deaths.withColumn("items", basket_items(deaths, FeatureSet().columns))


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return every delivered value that violates its declared warehouse type or length."""
    return constraints.find_invalid_fields(
        CsvFiles(read_csv_lines(spark, folder)), TABLES
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null and duplicate primary keys of each delivered table, across all its files."""
    primary_keys = constraints.extract_primary_keys(
        CsvFiles(read_csv_lines(spark, folder)), TABLES
    )
    counts = primary_keys.groupBy("table_name", "key_value").agg(
        count("*").alias("record_count"),
        count_distinct("file_name").alias("file_count"),
    )
    return counts.filter("key_value IS NULL OR record_count > 1")


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned foreign keys: values in the delivered facts with no match in the delivered dimensions."""
    files = CsvFiles(read_csv_lines(spark, folder))
    join_keys = ["column_name", "key_value"]
    fk_counts = (
        constraints.extract_foreign_keys(files)
        .groupBy("table_name", *join_keys, "file_name")
        .count()
    )
    fk_counts = fk_counts.groupBy("table_name", *join_keys).agg(
        F.sum("count").alias("record_count"), F.min("file_name").alias("first_file")
    )
    return fk_counts.join(
        constraints.extract_primary_keys(files, DIMENSIONS)
        .select(*join_keys)
        .distinct(),
        join_keys,
        "left_anti",
    ).select(*fk_counts.columns)


def _load_valid_files(
    files: CsvFiles,
    warehouse: CatalogWarehouse,
    tables: Sequence[Table],
    dimensions: Mapping | None = None,
) -> DataFrame:
    """Load the valid files for ``tables``, and return every file's validation result. Each line is parsed once."""
    parsed = map_concurrently(
        warehouse.spark,
        lambda table: materialize(constraints.typed_records(files, table)),
        tables,
    )
    records = {table: sized_frame.frame for table, sized_frame in zip(tables, parsed)}
    validation_results = materialize(
        constraints.validate_files(files, records, dimensions)
    )
    valid_files = validation_results.reshaped(
        validation_results.frame.filter("fault IS NULL").select("file_name")
    )

    def load_table(table: Table) -> None:
        warehouse.append(
            table,
            join_broadcast_or_salted(
                records[table], valid_files, ["file_name"], "left_semi"
            ).select(*table.columns),
        )

    map_concurrently(warehouse.spark, load_table, tables)
    return validation_results.frame


def _build_load_report(validation_results: DataFrame) -> DataFrame:
    expected_tables = literal_frame(
        validation_results.sparkSession,
        [[table.name] for table in TABLES],
        "table_name string",
    )
    missing_tables = expected_tables.join(
        validation_results.select("table_name").distinct(), "table_name", "left_anti"
    )
    file_statuses = validation_results.selectExpr(
        "table_name",
        "file_name",
        "IF(fault IS NULL, 'loaded', 'failed') AS status",
        "IF(fault IS NULL, record_count, 0) AS rows_loaded",
        "fault",
    )
    return union_all(
        [
            file_statuses,
            missing_tables.selectExpr(
                "table_name", "'missing' AS status", "0L AS rows_loaded"
            ),
        ]
    )
