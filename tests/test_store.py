from __future__ import annotations

import random
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from crashmart.operators.frames import literal_frame
from crashmart.session import (
    CHECKPOINT_SETTING,
    map_concurrently,
    ensure_checkpoint_dir,
    temporary_settings,
)
from crashmart.sources.filesystem import FileSystem
from crashmart.sources.store import Store


def ids(store: Store, table_name: str) -> list[int]:
    return sorted(row.id for row in store.read(table_name).collect())


def test_failed_transaction_preserves_committed_tables(spark, tmp_path):
    with Store(spark, tmp_path).change() as txn:
        txn.write_all({"a": spark.range(2), "b": spark.range(3)})
    with pytest.raises(ZeroDivisionError), Store(
        spark, tmp_path
    ).change() as failed_txn:
        failed_txn.write("a", spark.range(9))
        failed_txn.marks["progress"] = 1 / 0
    store = Store(spark, tmp_path)
    assert (ids(store, "a"), ids(store, "b"), store.marks) == ([0, 1], [0, 1, 2], {})
    assert store.unused_folders() == [failed_txn.folder]


def test_reader_keeps_snapshot_while_tables_are_replaced(spark, tmp_path):
    with Store(spark, tmp_path).change() as txn:
        txn.write_all({"a": spark.range(1), "b": spark.range(1)})
    reader = Store(spark, tmp_path)
    with Store(spark, tmp_path).change(from_empty=True) as txn:
        txn.write("a", spark.range(5, 6))
    latest = Store(spark, tmp_path)
    assert (ids(reader, "a"), ids(latest, "a"), latest.names) == ([0], [5], ["a"])


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    stale_store = Store(spark, tmp_path)
    with Store(spark, tmp_path).change() as txn:
        txn.marks["writer"] = "quick"
    with pytest.raises(FileExistsError), stale_store.change() as txn:
        txn.marks["writer"] = "slow"
    assert Store(spark, tmp_path).marks == {"writer": "quick"}


def test_append_resolves_columns_by_name(spark, tmp_path):
    store = Store(spark, tmp_path)
    for rows, schema in [
        ([(1, "a")], "id bigint, tag string"),
        ([("b", 2)], "tag string, id int"),
        ([], "id int"),
    ]:
        with store.change() as txn:
            txn.append("t", literal_frame(spark, rows, schema))
    assert sorted(store.read("t").collect()) == [(1, "a"), (2, "b")]
    assert (store.row_count("t"), len(store.paths("t"))) == (2, 2)


def test_appended_parts_are_compacted_at_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("crashmart.sources.store._MERGED_AT_ONCE", 3)
    store, part_counts = Store(spark, tmp_path), []
    for batch in range(10):
        with store.change() as txn:
            txn.append("t", spark.range(batch, batch + 1, numPartitions=1))
        part_counts.append(len(store.paths("t")))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2] and ids(store, "t") == list(
        range(10)
    )


def test_csv_overwrite_keeps_stable_path_and_previous_snapshot(spark, tmp_path):
    with Store(spark, tmp_path).change() as initial_txn:
        initial_txn.write_all({"a": spark.range(3), "b": spark.range(1)}, "csv")
    reader = Store(spark, tmp_path)
    with Store(spark, tmp_path).change(from_empty=True) as txn:
        txn.write("a", spark.range(7, 8), "csv")
    assert [path.name for path in tmp_path.glob("[!_.]*")] == ["a.csv"]
    assert spark.read.csv(
        str(tmp_path), header=True, recursiveFileLookup=True
    ).collect() == [("7",)]
    assert (ids(reader, "a"), ids(reader, "b")) == ([0, 1, 2], [0])


def test_recovers_from_failure_between_commit_and_move(spark, tmp_path, monkeypatch):
    with Store(spark, tmp_path).change() as txn:
        txn.write("a", spark.range(1), "csv")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError), Store(
        spark, tmp_path
    ).change() as txn:
        txn.write("a", spark.range(5, 6), "csv")
        patch.setattr(FileSystem, "move", lambda *_: 1 / 0)
    assert ids(Store(spark, tmp_path), "a") == [5]
    with Store(spark, tmp_path).change():
        assert spark.read.csv(str(tmp_path / "a.csv"), header=True).collect() == [
            ("5",)
        ]


def test_unmanaged_file_is_not_overwritten(spark, tmp_path):
    (tmp_path / "a.csv").write_text("not ours")
    with pytest.raises(FileExistsError), Store(spark, tmp_path).change() as txn:
        txn.write("a", spark.range(1), "csv")
    assert (tmp_path / "a.csv").read_text() == "not ours" and Store(
        spark, tmp_path
    ).names == []


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(4)
    # Generate synthetic text from tokens that commonly break CSV parsers.
    tokens = [
        "a",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "é",
        "😀",
        "\ufeff",
        "\uffff",
        "\x00",
        "null",
        "\\N",
    ]
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(500)),
        "x" * 50_000,
    ]
    rows = [
        (text, index, [True, False, None][index % 3], text)
        for index, text in enumerate(texts)
    ]
    with Store(spark, tmp_path).change() as txn:
        txn.write(
            "t",
            literal_frame(
                spark, rows, "first string, id int, flag boolean, last string"
            ),
            "csv",
        )
    assert txn.read("t").orderBy("id").collect() == rows


def test_csv_serializes_values_in_interoperable_format(spark, tmp_path):
    df = literal_frame(
        spark,
        [(60, True, False, None, 'a "b"')],
        "n int, yes boolean, no boolean, none string, t string",
    )
    with Store(spark, tmp_path).change() as txn:
        txn.write("t", df, "csv")
    (csv_path,) = Path(txn.paths("t")[0]).glob("*.csv")
    assert csv_path.read_text() == 'n,yes,no,none,t\n60,True,False,,"a ""b"""\n'


def make_fake_cluster_session(settings: dict, checkpoint_dirs: list) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    assert (
        ensure_checkpoint_dir(
            make_fake_cluster_session(
                {CHECKPOINT_SETTING: "hdfs:///shared"}, checkpoint_dirs
            )
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_dir(make_fake_cluster_session({}, checkpoint_dirs))
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_concurrent_actions_inherit_caller_scheduler_pool(spark):
    context = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    context.setLocalProperty(pool_property, "nightly")
    try:
        assert (
            map_concurrently(spark, context.getLocalProperty, [pool_property] * 3)
            == ["nightly"] * 3
        )
    finally:
        context.setLocalProperty(pool_property, None)


def test_overlapping_settings_are_restored_after_last_context_exits(spark):
    config_key = "spark.sql.files.minPartitionNum"
    first, second = ExitStack(), ExitStack()
    first.enter_context(temporary_settings(spark, {config_key: 3}))
    second.enter_context(temporary_settings(spark, {config_key: 5}))
    first.close()
    assert spark.conf.get(config_key) == "5"
    second.close()
    assert spark.conf.get(config_key, None) is None
