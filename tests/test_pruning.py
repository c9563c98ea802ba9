import pytest
from hypothesis import given
from hypothesis import strategies as st

from curarium import (
    blank_to_null,
    drop_empty_columns,
    drop_trash_columns,
    null_to_blank,
)
from tests.support import to_multiset, rows, table


@pytest.fixture(scope="module")
def leftovers(spark):
    return table(
        spark,
        "nulls, zeros, zero_or_null, mixed, mixed_or_null, decimal_text, numeric_zero double, real",
        (None, "0", "0", "0", "0", "0.0", 0.0, "0"),
        (None, "0", None, "n/a", "n/a", "0.0", 0.0, "x"),
        (None, "0", "0", "0", None, "0.0", 0.0, "0"),
    )


@pytest.fixture(scope="module")
def readings(spark):
    records = [
        (1.5, 0.0, None, "0"),
        (1.5, 0.0, None, "n/a"),
        (None, 0.0, None, "0"),
        (None, 0.0, None, "0"),
    ]
    return table(
        spark, "level double, offset double, checked boolean, remark", *records
    )


def test_drops_columns_containing_only_nulls_and_zeros(leftovers):
    assert drop_empty_columns(leftovers).columns == [
        "mixed",
        "mixed_or_null",
        "decimal_text",
        "real",
    ]


def test_drops_only_all_null_columns_when_no_placeholders_are_given(leftovers):
    assert drop_trash_columns(leftovers).columns == leftovers.columns[1:]


def test_dropping_mixed_placeholder_columns_is_opt_in_and_requires_no_nulls(leftovers):
    assert drop_trash_columns(leftovers, ["0", "n/a"]).columns == [
        "mixed",
        "mixed_or_null",
        "decimal_text",
        "real",
    ]
    assert drop_trash_columns(leftovers, ["0", "n/a"], require_all=False).columns == [
        "mixed_or_null",
        "decimal_text",
        "real",
    ]


def test_protected_columns_are_kept_and_moved_to_the_end(readings):
    assert drop_trash_columns(
        readings, [0], keep=["offset", "no_such_column"]
    ).columns == ["level", "remark", "offset"]


def test_row_deduplication_is_opt_in(readings):
    assert drop_trash_columns(readings, ["0", "n/a"], require_all=False).count() == 4
    deduplicated_df = drop_trash_columns(
        readings, ["0", "n/a"], require_all=False, unique=True
    )
    assert rows(deduplicated_df) == to_multiset((None,), (1.5,))


def test_handles_special_characters_in_placeholders_and_column_names(spark):
    df = table(spark, "a, b boolean, c int", ("it's \\ ${gone}", False, 1)).toDF(
        "a.b", "c d", "e`f"
    )
    assert drop_trash_columns(df, ["it's \\ ${gone}", "false"]).columns == ["e`f"]


def test_handles_many_placeholders(spark):
    df = table(spark, "last, mixed, real", ("149", "3", "1"), ("149", "66", "150"))
    assert drop_trash_columns(df, range(150)).columns == ["mixed", "real"]


def test_empty_dataframe_keeps_all_columns(leftovers):
    assert drop_empty_columns(leftovers.limit(0)).columns == leftovers.columns


def test_spark_job_count_does_not_grow_with_column_count(spark):
    def count_spark_jobs(num_columns):
        wide_df = spark.range(3).selectExpr(
            *[f"CAST(id * {i % 2} AS STRING) AS c{i}" for i in range(num_columns)]
        )
        spark.sparkContext.setJobGroup(f"width {num_columns}", "pruning")
        assert (
            len(drop_trash_columns(wide_df, ["0", "n/a"]).columns) == num_columns // 2
        )
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"width {num_columns}")
        )

    assert count_spark_jobs(2) <= 2
    assert count_spark_jobs(200) <= 2


def test_missing_values_are_converted_without_trimming(spark):
    df = table(
        spark,
        "text, number int, flag boolean",
        ("", 0, True),
        (" ", None, None),
        ("NA", 7, False),
    )
    assert rows(blank_to_null(df)) == to_multiset(
        (None, 0, True), (" ", None, None), ("NA", 7, False)
    )
    assert rows(null_to_blank(df)) == to_multiset(
        ("", "0", "TRUE"), (" ", "", ""), ("", "7", "FALSE")
    )


@given(
    st.lists(
        st.tuples(*[st.sampled_from([None, "0", "n/a", "x"])] * 6),
        min_size=1,
        max_size=4,
    )
)
def test_pruning_is_idempotent(spark, records):
    df = table(spark, "key, a, b, c, d, e, f", *[("k", *record) for record in records])
    pruned_df = drop_trash_columns(df, ["0", "n/a"], require_all=False)
    assert (
        drop_trash_columns(pruned_df, ["0", "n/a"], require_all=False).columns
        == pruned_df.columns
    )
