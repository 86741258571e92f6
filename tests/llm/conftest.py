"""Spark settings that make small test datasets span multiple Arrow batches and partitions."""

import pytest

from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def small_batches(spark):
    conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
        "spark.sql.shuffle.partitions": 3,
    }
    with settings(spark, conf):
        yield
