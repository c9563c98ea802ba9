"""Data profiling and quality metrics for the registry's columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    posexplode,
    regexp_replace,
    spark_partition_id,
    struct,
    when,
)

from curarium.functions import sql
from curarium.functions.cells import weighted_mode, string_array_literal, map_values
from curarium.functions.sql import literal, quote
from curarium.model import GROUP, MATERIAL_ID, RECORD_ID, SPECIMEN_ID, SUBJECT_ID
from curarium.operators.columns import (
    blank_to_null,
    drop_status_columns,
    missing_to_null,
    select_columns,
    unpivot_to_cells,
    cast_to_string,
)
from curarium.operators.dictionary import describe_fields
from curarium.operators.pruning import ZERO
from curarium.operators.vocabulary import (
    ANNOTATION,
    get_categorical_fields,
    count_undefined_values,
)
from curarium.runtime.scratch import materialize
from curarium.runtime.session import create_literal_dataframe
from curarium.scaling.skew import equi_join, lookup

CANDIDATE_LEVELS = ("study_id", SUBJECT_ID, SPECIMEN_ID, MATERIAL_ID)
# A sketch with 2**14 registers takes 8 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14
# Partial sketches are merged by tree aggregation, so that no single task receives all sketches of a group.
SKETCH_MERGE_BRANCHES = 1024
# Numbers are treated as fixed-width codes if at least one in this many has a leading zero.
PADDING_RATIO_DENOMINATOR = 20


def column_profile(df: DataFrame) -> DataFrame:
    """Compute exact counts of each column's missing, placeholder and distinct values from the raw strings."""
    value = col("value")

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    value_counts = (
        unpivot_to_cells(df, [], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count for each column so that an empty table still produces a profile.
    zero_rows = [(name, None, 0) for name in df.columns]
    zero_counts = create_literal_dataframe(
        df.sparkSession, zero_rows, "column_name string, value string, count bigint"
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_if(value.isNull()).alias("null_count"),
            count_rows_if(value == "").alias("empty_count"),
            count_rows_if(value == ZERO).alias("zero_count"),
            count_rows_if(value == "NA").alias("na_count"),
            count_if(value != "").alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            (count_if(~value.isin("", ZERO)) > 0).alias("informative"),
        )
    )


def find_irregular_formats(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return every value format that differs from its field's most common format, regardless of frequency.

    A value's *layout* masks upper-case letters as ``A``, other letters as ``a`` and digits as ``9``.
    Its *shape* collapses each run, so ``M00000012`` has layout ``A99999999`` and shape ``A+9+``. A field
    is checked by layout if most values of its most common shape share one layout, unless they are plain
    numbers without leading zeros. Other fields are checked by shape. Missing values are skipped, as are
    fields that mostly contain multi-word text.
    """
    cells = unpivot_to_cells(
        missing_to_null(select_columns(records, fields)), [], fields
    ).dropna()
    layout = col("field_value")
    for pattern, mask_char in (
        (r"[\p{L}&&\P{Lu}]\p{M}*+", "a"),
        (r"\p{Lu}\p{M}*+", "A"),
        ("[0-9]", "9"),
    ):
        layout = regexp_replace(layout, pattern, mask_char)
    value_counts = cells.groupBy("field_name", "field_value").count()
    layout_counts = value_counts.groupBy("field_name", layout.alias("layout")).agg(
        F.sum("count").alias("records"),
        expr("sum(IF(field_value RLIKE '^0[0-9]', count, 0)) AS padded"),
        F.min("field_value").alias("example"),
    )
    layouts = materialize(
        layout_counts.withColumn(
            "shape", regexp_replace("layout", r"([Aa9])\1*+", "$1+")
        )
    )

    is_padded = F.sum("padded") * PADDING_RATIO_DENOMINATOR >= F.sum("records")
    is_plain_number = col("shape").rlike(r"\A-?9\+(?:\.9\+)?\z") & ~is_padded
    is_fixed_width = (2 * F.max("records") > F.sum("records")) & ~is_plain_number
    shapes = layouts.groupBy("field_name", "shape").agg(
        when(is_fixed_width, weighted_mode("layout", "records")).alias("fixed_layout"),
        F.sum("records").alias("shaped"),
    )
    field_stats = shapes.groupBy("field_name").agg(
        F.min(struct(-col("shaped"), "shape", "fixed_layout")).alias("usual"),
        F.sum("shaped").alias("filled"),
        expr("sum(IF(shape RLIKE '[Aa][+][^ ]? +[Aa]', shaped, 0)) AS worded"),
    )
    joined = lookup(
        layouts,
        materialize(field_stats.filter("2 * worded <= filled")),
        ["field_name"],
        spread_by=["layout"],
    )
    formats = joined.selectExpr(
        "*",
        "IF(usual.fixed_layout IS NULL, shape, layout) AS value_format",
        "coalesce(usual.fixed_layout, usual.shape) AS usual_format",
    )
    return (
        formats.filter("value_format != usual_format")
        .groupBy("field_name", "value_format", "usual_format")
        .agg(
            F.sum("records").alias("record_count"),
            expr("sum(records) / max(filled) AS share"),
            F.min("example").alias("example"),
        )
    )


def estimate_field_cardinality(records: DataFrame) -> DataFrame:
    """Estimate each field's number of distinct values, per access group and overall.

    A single pass builds a HyperLogLog sketch per group and field. These are merged for the overall estimates.
    """
    cleaned = blank_to_null(cast_to_string(drop_status_columns(records)))
    fields = cleaned.drop(GROUP).columns
    sketch_aggs = [
        expr(
            f"struct(count({name}) AS filled_count, hll_sketch_agg({name}, {SKETCH_PRECISION}) AS sketch) AS {name}"
        )
        for name in map(quote, fields)
    ]
    branch = (spark_partition_id() % SKETCH_MERGE_BRANCHES).alias("_branch")
    partial_sketches = cleaned.groupBy(GROUP, branch).agg(*sketch_aggs)
    sketches = partial_sketches.drop("_branch").unpivot(
        GROUP, None, "field_name", "summary"
    )
    return (
        sketches.groupingSets(
            [["field_name", GROUP], ["field_name"]], GROUP, "field_name"
        )
        .agg(
            when(grouping(GROUP) == 1, "all").otherwise("group").alias("count_scope"),
            F.sum("summary.filled_count").alias("filled_count"),
            hll_sketch_estimate(hll_union_agg("summary.sketch")).alias(
                "distinct_estimate"
            ),
        )
        .select("count_scope", GROUP, "field_name", "filled_count", "distinct_estimate")
    )


def build_quality_scorecard(
    records: DataFrame, dictionary: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Compute completeness metrics and undefined value counts for each access group and form."""
    form_by_field = {
        field.name: field.form for field in describe_fields(records, dictionary)
    }
    cleaned = blank_to_null(records)

    def build_metrics_expr(form: str) -> str:
        not_null_checks = [
            f"{quote(name)} IS NOT NULL"
            for name in form_by_field
            if form_by_field[name] == form
        ]
        filled_count = sql.count_true(not_null_checks)
        return f"struct({literal(form)}, count(*) * {len(not_null_checks)}, sum({filled_count}), count_if({filled_count} = {len(not_null_checks)}))"

    metrics_type = "struct<form_name: string, cell_count: bigint, filled_cells: bigint, complete_records: bigint>"
    form_metrics = expr(
        sql.array(
            map(build_metrics_expr, dict.fromkeys(form_by_field.values())), metrics_type
        )
    )
    completeness = (
        cleaned.groupBy(GROUP)
        .agg(count("*").alias("record_count"), form_metrics.alias("tallies"))
        .select(GROUP, "record_count", inline("tallies"))
    )
    categorical_fields = [
        name
        for name in get_categorical_fields(records, definitions)
        if name in form_by_field
    ]
    undefined_counts = (
        count_undefined_values(records, definitions, categorical_fields, by=[GROUP])
        .groupBy(
            GROUP,
            map_values(
                ANNOTATION, {name: form_by_field[name] for name in categorical_fields}
            ).alias("form_name"),
        )
        .agg(F.sum("record_count").alias("undefined_cells"))
    )
    return equi_join(
        completeness, undefined_counts, [GROUP, "form_name"], "left", nulls_match=True
    ).selectExpr(
        GROUP,
        "form_name",
        "record_count",
        "cell_count",
        "filled_cells",
        "filled_cells / cell_count AS fill_rate",
        "complete_records",
        "coalesce(undefined_cells, 0) AS undefined_cells",
    )


def profile_functional_dependencies(
    records: DataFrame, levels: Sequence[str] = CANDIDATE_LEVELS
) -> DataFrame:
    """Measure how well each id column functionally determines every other field.

    An entity is tested for a field if at least two of its records have a value, and violates the dependency
    if those values differ. Each entity is shuffled as one wide row with the min and max hash of every field.
    """
    cleaned = blank_to_null(drop_status_columns(records).drop(RECORD_ID))
    fields = cleaned.columns
    hash_exprs = [
        f"nvl2({name}, xxhash64({name}), NULL) AS {name}" for name in map(quote, fields)
    ]
    hashed = cleaned.selectExpr(
        *hash_exprs, f"{sql.array(map(quote, levels))} AS _entities"
    )
    entities = hashed.select("*", posexplode("_entities").alias("_level", "_entity"))
    violation_aggs = [
        expr(f"IF(count({name}) > 1, min({name}) != max({name}), NULL) AS {name}")
        for name in map(quote, fields)
    ]
    count_aggs = [
        expr(
            f"struct(count({name}) AS tested_entities, count_if({name}) AS violating_entities) AS {name}"
        )
        for name in map(quote, fields)
    ]
    violation_flags = (
        entities.dropna(subset=["_entity"])
        .groupBy("_entity", "_level")
        .agg(*violation_aggs)
    )
    # Add a row with null flags for each level so that levels with no entities still appear in the output.
    all_levels = create_literal_dataframe(
        records.sparkSession, [(index,) for index in range(len(levels))], "_level int"
    )
    return (
        violation_flags.unionByName(all_levels, allowMissingColumns=True)
        .groupBy(string_array_literal(levels)[col("_level")].alias("entity_level"))
        .agg(*count_aggs)
        .unpivot("entity_level", None, "field_name", "tally")
        .filter("field_name != entity_level")
        .select("entity_level", "field_name", "tally.*")
        .withColumn(
            "agreement",
            expr("try_divide(tested_entities - violating_entities, tested_entities)"),
        )
    )
