import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from epipanel.session import build_session
from tests.samples import PANEL_SCHEMA, write_parquet_file
from tests.support import get_executed_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a predefined query on a temporary dataset of the given rows."""

    def run_query(query, rows, schema=PANEL_SCHEMA, table="clean_panel"):
        data_dir = tmp_path_factory.mktemp("data")
        write_parquet_file(data_dir / f"{table}.parquet", rows, schema)
        return query(spark, str(data_dir))

    return run_query


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is written, collected or checkpointed."""
    captured_plans = []

    def patch_action(target_class, method_name, get_df):
        original_action = getattr(target_class, method_name)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(get_executed_plan(get_df(self)))
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, wrapper)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for method_name in ("collect", "toArrow", "checkpoint"):
        patch_action(type(spark.range(0)), method_name, lambda df: df)
    return captured_plans
