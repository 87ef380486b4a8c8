"""Helpers for Spark sessions, shared working directories and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen above this size would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs run many small plans that share generated code. These settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_folder_lock = threading.Lock()
_settings_lock = threading.Lock()
# Maps (session, setting) to the original value, followed by each active override in the order applied.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI. The library itself works with any session."""
    builder = SparkSession.builder.appName("crashmart").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory for ``DataFrame.checkpoint``, configuring it if needed.

    On a cluster, set ``spark.checkpoint.dir`` to a path accessible to all executors. Local mode falls
    back to a temporary directory.
    """
    sc = spark.sparkContext
    with _folder_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
        if not checkpoint_dir:
            if not is_single_machine(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="crashmart-")
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        # Wrapping per item gives each thread its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Contexts may overlap across threads. The original values are restored when the last one exits.
    """
    token = object()
    with _settings_lock:
        for key, value in settings.items():
            _overrides.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                token
            ] = str(value)
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                _release_override(spark, key, token)


def _release_override(spark: SparkSession, key: str, token: object) -> None:
    values_by_token = _overrides[spark, key]
    del values_by_token[token]
    *older_values, value = values_by_token.values()
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
    if not older_values:
        del _overrides[spark, key]
