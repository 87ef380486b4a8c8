from __future__ import annotations

import os

import pytest

from crashmart.operators.joins import HOT_KEY_SETTING
from crashmart.operators.sizing import SMALL_TABLE_SETTING
from crashmart.session import build_session
from tests.awkward import write_edge_case_inputs

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving time to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that forces large-data plans: no table counts as small, and the hot key threshold is 20 rows."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "-1")
    session.conf.set(HOT_KEY_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["small plans", "large plans"])
def any_spark(request, spark, large_spark):
    return spark if request.param == "small plans" else large_spark


@pytest.fixture(scope="session")
def tiny_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))
