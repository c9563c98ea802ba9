"""Shared fixtures for Spark sessions, data directories and cached batch job runs."""

from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from curarium import build_session, latest_version
from curarium.cli import JOBS
from tests.awkward_data import write_edge_case_tables
from tests.support import read_rows

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session with a time zone far from UTC, to catch results that depend on the time zone."""
    session = build_session(
        "curarium tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Test queries are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def shuffling(spark: SparkSession) -> SparkSession:
    """A session with auto-broadcast disabled, so small tables use the same shuffle joins as large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def partitioned(spark: SparkSession) -> SparkSession:
    """A session with auto-broadcast and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01", data_dir)
    return data_dir


@dataclass(frozen=True)
class JobRun:
    """A job's result and the directory of its published version."""

    result: pa.Table
    version_dir: Path | None

    def written(self, name: str) -> list[dict]:
        return read_rows(self.version_dir, name)


class JobRunCache:
    """Runs each job at most once on the edge-case tables. Small jobs mostly wait, so they run concurrently."""

    def __init__(
        self,
        session: SparkSession,
        data_dir: Path,
        out_root: Path,
        pool: ThreadPoolExecutor,
    ) -> None:
        self.session = session
        self.data_dir = data_dir
        self.out_root = out_root
        self.pool = pool
        self.runs: dict[str, Future[JobRun]] = {}

    def start(self, *names: str) -> None:
        for name in names:
            if name not in self.runs:
                self.runs[name] = self.pool.submit(self._run, name)

    def __getitem__(self, name: str) -> JobRun:
        self.start(name)
        return self.runs[name].result()

    def _run(self, name: str) -> JobRun:
        job = JOBS[name]
        out_dir = str(self.out_root / name)
        options = (
            {"out_dir": out_dir}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        )
        result = job(self.session, str(self.data_dir), **options).toArrow()
        version = latest_version(self.session, out_dir)
        return JobRun(result, version and Path(version.path))


@pytest.fixture(scope="session")
def job_runs(
    shuffling: SparkSession, awkward_dir: Path, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[JobRunCache]:
    pool = ThreadPoolExecutor(max_workers=5)
    yield JobRunCache(shuffling, awkward_dir, tmp_path_factory.mktemp("outputs"), pool)
    pool.shutdown(cancel_futures=True)
