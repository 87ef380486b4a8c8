"""Cross-check every query that has reference SQL on ordinary, edge-case and empty inputs."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from crashmart.cli import discover_commands
from crashmart.plans.cross_checks import SQL_FOLDER, read_cross_check_sql
from tests.builders import write_inputs
from tests.compare import assert_matches_sql

QUERIES = {
    name: query
    for name, query in discover_commands().items()
    if (SQL_FOLDER / f"{name}.sql").exists()
}

# Together, these queries cover every plan that is used only for large tables or hot keys.
LARGE_PLAN_QUERIES = (
    "dim_date",
    "fact_person_fatality",
    "incremental_star_load",
    "view_road_time",
    "crash_person_conflicts",
    "crash_version_history",
    "restate_monthly_deaths",
    "unmatched_area_names",
    "check_column_types",
    "deadliest_crashes",
    "rules_by_state",
    "mining_one_hot",
    "infer_csv_schemas",
)
VIEW_REGISTERING_QUERIES = (
    "infer_csv_schemas",
    "warehouse_query_slice",
    "open_csv_star",
)

CASES = [
    (inputs, name) for inputs in ("ordinary", "awkward", "empty") for name in QUERIES
]
CASES += [("large plans", name) for name in LARGE_PLAN_QUERIES]


@pytest.fixture(scope="module")
def outcomes(request, spark, large_spark, tiny_data, awkward_data, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates the runtime at this data size."""
    scenarios = {
        "ordinary": (spark, tiny_data),
        "awkward": (spark, awkward_data),
        "empty": (spark, write_inputs(tmp_path_factory.mktemp("empty"))),
        "large plans": (large_spark, awkward_data),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    view_lock = threading.Lock()

    def check_query(session, data_dir: str, name: str) -> None:
        with view_lock if name in VIEW_REGISTERING_QUERIES else nullcontext():
            result_df = QUERIES[name](session, data_dir)
        assert_matches_sql(result_df, read_cross_check_sql(name), data_dir)

    futures = {}
    for inputs, scenario in scenarios.items():
        with ThreadPoolExecutor(5) as pool:
            for name in [
                case["name"] for case in selected_cases if case["inputs"] == inputs
            ]:
                futures[inputs, name] = pool.submit(check_query, *scenario, name)
    return futures


@pytest.mark.parametrize(("inputs", "name"), CASES)
def test_query_matches_reference_sql(outcomes, inputs, name):
    outcomes[inputs, name].result()
