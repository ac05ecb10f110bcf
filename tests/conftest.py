"""Shared pytest fixtures."""

from collections.abc import Iterator
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from motorlake.lake.layout import Lake
from tests.support import force_shuffle_joins, get_spark_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return get_spark_session()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: once with broadcast joins enabled and once with shuffle joins forced."""
    with force_shuffle_joins(spark) if request.param == "large" else nullcontext():
        yield
