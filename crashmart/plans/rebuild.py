"""Resumable entry point for the nightly pipeline: star schema, reports and rule mining."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from crashmart.operators.frames import literal_frame
from crashmart.plans.mining import TOP_RULES, mine_top_rules
from crashmart.plans.quality import check_star_keys
from crashmart.plans.reports import REPORTS, run_business_reports
from crashmart.plans.star import build_star_schema
from crashmart.session import new_work_dir
from crashmart.sources.store import Store
from crashmart.warehouse.model import TABLES

log = logging.getLogger(__name__)

KEY_VIOLATIONS = "key_violations"


def rebuild_all(
    spark: SparkSession, data_dir: str, output: str, stop_after: str | None = None
) -> DataFrame:
    """Run the ``star``, ``reports`` and ``mining`` stages, skipping any already complete in ``output``.

    A stage is marked complete only after all its tables are committed, so an interrupted run can always
    be restarted. Use a new ``output`` for new input. Returns each completed table with its row count
    and the number of the run that wrote it.
    """
    if stop_after not in (None, *_STAGES):
        raise ValueError(
            f"There is no stage {stop_after}; the stages are {', '.join(_STAGES)}"
        )
    checkpoint_store = Store(spark, output)
    run_number = max(checkpoint_store.marks.values(), default=0) + 1
    summary_rows = []
    for stage, (run_stage, table_names) in _STAGES.items():
        if stage in checkpoint_store.marks:
            log.info("Stage %s is already complete", stage)
        else:
            run_stage(
                spark,
                data_dir if stage == "star" else f"{output}/star",
                f"{output}/{stage}",
            )
            with checkpoint_store.change() as txn:
                txn.marks[stage] = run_number
        stage_store = Store(spark, f"{output}/{stage}")
        summary_rows += [
            (stage, name, stage_store.row_count(name), checkpoint_store.marks[stage])
            for name in table_names
        ]
        if stage == stop_after:
            break
    return literal_frame(
        spark,
        summary_rows,
        "stage string, output_name string, row_count bigint, written_in_run int",
    )


def rebuild_all_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild in two runs: stop after the ``star`` stage, then resume with the remaining stages."""
    output = output or new_work_dir(spark, "rebuild")
    rebuild_all(spark, data_dir, output, stop_after="star")
    return rebuild_all(spark, data_dir, output)


def _star_stage(spark: SparkSession, data_dir: str, output: str) -> None:
    build_star_schema(spark, data_dir, output, file_format="parquet")
    with Store(spark, output).change() as txn:
        txn.write(KEY_VIOLATIONS, check_star_keys(spark, output))
    if violation_count := txn.row_count(KEY_VIOLATIONS):
        log.warning(
            "The star has %d key violations; see %s",
            violation_count,
            txn.paths(KEY_VIOLATIONS)[0],
        )


def _reports_stage(spark: SparkSession, star: str, output: str) -> None:
    run_business_reports(spark, star, output)
    if failures := Store(spark, output).marks["failed_reports"]:
        raise RuntimeError(f"The reports stage is incomplete: {failures}")


# Stages in execution order, each with its function and output tables.
_STAGES = {
    "star": (_star_stage, [table.name for table in TABLES]),
    "reports": (_reports_stage, [report.__name__ for report in REPORTS]),
    "mining": (mine_top_rules, [TOP_RULES]),
}
