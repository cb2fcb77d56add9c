import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskloom.runtime import SHARED_FOLDER_CONFIG_KEY, build_session
from tests import tables

JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        SHARED_FOLDER_CONFIG_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def stored_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Physical plans of the DataFrames checkpointed during a test, which lineage truncation hides from the final plan."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_and_checkpoint)
    return plans


@pytest.fixture(scope="session")
def large_folder() -> str:
    """Realistic tables with over 10,000 labelled applicants, enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Realistic tables with about 1,600 applicants."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small tables with nulls, ties, duplicates, zeros and edge-case text. One applicant has a third of the rows."""
    return tables.write(tables.awkward(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    empty_tables = {name: table.slice(0, 0) for name, table in tables.awkward().items()}
    return tables.write(empty_tables, tmp_path_factory.mktemp("empty"))
