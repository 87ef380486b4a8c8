from __future__ import annotations

import json

from crashmart import cli
from crashmart.plans.mining import mining_baskets
from crashmart.sources.store import Store
from tests.builders import make_record, write_inputs, write_table


def test_help_lists_all_commands():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_commands())


def test_query_accepts_options_and_saves_result(spark, tmp_path, capsys):
    data_dir = write_inputs(
        tmp_path, crash_records=[make_record(1)], fatality_records=[make_record(1)]
    )
    output_dir = tmp_path / "saved"
    cli.main(
        ["--save", str(output_dir), "mining_baskets", data_dir, "--speed", "category"]
    )
    assert (
        "speed_category=Medium"
        in Store(spark, output_dir).read(mining_baskets.__name__).first()["items"]
    )
    cli.main(["list_tables", str(output_dir)])
    statement = "SELECT road_type FROM dim_road WHERE speed_limit = :speed"
    cli.main(
        [
            "query_warehouse",
            data_dir,
            statement,
            "--parameters",
            json.dumps({"speed": 60}),
        ]
    )
    stdout = capsys.readouterr().out
    assert "mining_baskets" in stdout and "Local Road" in stdout


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    write_table(
        tmp_path / "feed" / "1.parquet",
        "fatality_records",
        [make_record(1), make_record(2)],
    )
    cli.main(["stream_monthly_deaths", str(tmp_path / "feed"), str(tmp_path / "out")])
    assert Store(spark, tmp_path / "out").read("monthly_deaths").first().deaths == 2
