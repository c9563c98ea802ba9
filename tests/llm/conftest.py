"""Spark session and sample corpus fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from curarium.llm.joins import BROADCAST_SETTING
from tests.support import read_rows


@pytest.fixture(scope="session")
def unbroadcast(spark: SparkSession) -> SparkSession:
    """A session with broadcast joins disabled, so small results use the same join strategy as large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_SETTING, "-1")
    return session


@pytest.fixture(scope="session", params=["spark", "unbroadcast"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """A session parametrized to run each test with and without broadcast joins."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return {
        document["doc_id"]: document["text"]
        for document in read_rows(sample_dir, "documents")
    }
