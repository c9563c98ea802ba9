"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curarium.model import GROUP
from curarium.runtime.session import create_literal_dataframe

DICTIONARY_SCHEMA = "field_name, form_name, field_annotation"
RECORD_KEY = f"molecular_id, {GROUP}"
UPLOAD_KEY = (
    "upload_row_id bigint, batch_id bigint, submitted_at timestamp, molecular_id"
)


def _with_default_types(schema: str) -> str:
    return ", ".join(
        field if " " in field else f"{field} string" for field in schema.split(", ")
    )


def table(spark: SparkSession, schema: str, *records: tuple) -> DataFrame:
    """Create a DataFrame from tuples. Columns without a type default to string."""
    return create_literal_dataframe(spark, records, _with_default_types(schema))


def write_table(path: Path, schema: str, records: Iterable[dict]) -> None:
    """Write dict records to a single Parquet file. Omitted columns are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(records), to_arrow_schema(StructType.fromDDL(schema))
        ),
        path,
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect a result as a multiset of row tuples, optionally selecting only ``columns``."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = (
        column.to_pylist()
        for column in (arrow_table.select(columns) if columns else arrow_table).columns
    )
    return Counter(zip(*column_values, strict=True))


def to_multiset(*records: tuple) -> Counter:
    """Return the expected rows as a multiset for order-independent comparison."""
    return Counter(records)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a query in DuckDB, registering each Parquet table in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert rows(actual) == rows(expected)


def blank_as_none(record: dict, columns: Sequence[str] | None = None) -> dict:
    """Return the record with empty strings replaced by ``None``, optionally selecting only ``columns``."""
    return {
        name: None if record[name] == "" else record[name] for name in columns or record
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
