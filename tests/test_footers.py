"""Test column classification using Parquet footer statistics."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curarium import blank_to_null
from curarium.operators.pruning import classify_columns
from curarium.sources.footers import read_footer_stats

LONG_PLACEHOLDER = "a placeholder that is longer than some writers keep"


def test_classification_matches_with_and_without_footer_stats(spark, tmp_path):
    rng = random.Random(5)
    values_by_type = {
        pa.string(): [None, "", "0", "1", "n/a", LONG_PLACEHOLDER],
        pa.int32(): [None, -1, 0, 1],
        pa.bool_(): [None, False, True],
        pa.float64(): [None, 0.0, float("nan")],
        pa.list_(pa.int8()): [None, [], [None]],
    }
    dtypes = [pa.string()] * 24 + [*values_by_type] * 4
    column_specs = {
        f"c.{n}": (dtype, rng.sample(values_by_type[dtype], rng.randint(1, 3)))
        for n, dtype in enumerate(dtypes)
    }
    for file_index, row_count in enumerate([9, 0, 5]):
        columns = {
            name: pa.array(rng.choices(values, k=row_count), dtype)
            for name, (dtype, values) in column_specs.items()
        }
        stats_columns = [
            name for name in column_specs if file_index != 2 or rng.random() < 0.8
        ]
        pq.write_table(
            pa.table(columns),
            tmp_path / f"{file_index}.parquet",
            row_group_size=3,
            write_statistics=stats_columns,
        )
    raw_df = spark.read.parquet(str(tmp_path))
    df = blank_to_null(raw_df)
    footer_stats = blank_to_null(read_footer_stats(spark, str(tmp_path), raw_df.schema))
    for placeholders, require_all in (
        ([], True),
        (["0", "n/a"], True),
        (["0", "n/a", "false", LONG_PLACEHOLDER], False),
    ):
        expected = classify_columns(df, placeholders, require_all=require_all)
        assert (
            classify_columns(
                df, placeholders, require_all=require_all, evidence=footer_stats
            )
            == expected
        )


def test_skips_data_pages_when_footer_stats_are_conclusive(spark, tmp_path):
    columns = {
        "unused": pa.array([None] * 4, pa.string()),
        "unticked": [0, None, 0, 0],
        "tissue": ["0", "blood", None, "skin"],
        "hidden": ["0", "1", "n/a", "0"],
    }
    path = tmp_path / "table.parquet"
    pq.write_table(pa.table(columns), path, use_dictionary=False)
    # Deliberately corrupt the data pages of every column except the last, so reading them fails.
    row_group = pq.read_metadata(path).row_group(0)
    with path.open("r+b") as file:
        for chunk in map(row_group.column, range(3)):
            file.seek(chunk.data_page_offset)
            file.write(b"\xff" * chunk.total_compressed_size)
    df = spark.read.parquet(str(path))
    classifications = classify_columns(
        df, ["0", "n/a"], evidence=read_footer_stats(spark, str(path), df.schema)
    )
    assert classifications == {
        "unused": "all_null",
        "unticked": "placeholder",
        "tissue": "kept",
        "hidden": "kept",
    }
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        classify_columns(df, ["0", "n/a"])
