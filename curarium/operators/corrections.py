"""Fuzzy-match misspelt categorical values to the nearest allowed value.

To avoid a cross join with the vocabulary, each allowed value is split into ``max_edits + 1``
segments. Any string within ``max_edits`` must contain at least one of them unchanged, near its
original offset. Joining on segments therefore finds every pair within that distance (Li et al.,
"Pass-Join: A Partition-based Method for Similarity Joins", 2011).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    struct,
    translate,
    trim,
)

from curarium.model import RECORD_ID
from curarium.operators.columns import get_string_columns, unpivot_to_cells
from curarium.operators.vocabulary import (
    ANNOTATION,
    VALUE,
    get_allowed_values,
    filter_annotation_names,
    count_undefined_values,
)
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import lookup

MAX_EDIT_DISTANCE = 2


def _normalize_value(column: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters for comparison."""
    return translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)


def _explode_segments(
    df: DataFrame, column: str, probes: list[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """Emit one segment per ``(growth, part, shift)`` probe, assuming the original is ``growth`` characters shorter."""
    probe_structs = ", ".join(
        f"named_struct('growth', {g}, 'part', {p}, 'shift', {s})" for g, p, s in probes
    )
    original_length = length(column) - col("growth")
    start, end = (
        floor((col("part") + offset) * original_length / num_segments).cast("int")
        for offset in (0, 1)
    )
    segment = col(column).substr(start + col("shift") + 1, end - start)
    exploded_df = df.select("*", inline(expr(f"array({probe_structs})")))
    return exploded_df.withColumns(
        {"length": original_length, "segment": segment}
    ).drop("growth", "shift")


def suggest_corrections(
    records: DataFrame, definitions: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return each undefined value in use, with the nearest allowed value within ``max_edits``, if any.

    Uses Levenshtein distance over code points. Ties go to the allowed value that sorts first.
    """
    allowed_df = get_allowed_values(definitions)
    fields = filter_annotation_names(allowed_df, get_string_columns(records))
    undefined_df = materialize(
        count_undefined_values(records, definitions, fields).withColumnRenamed(
            VALUE, "used_value"
        )
    )

    num_segments = max_edits + 1
    offsets = range(-max_edits, num_segments)
    # At least one unchanged segment has at most `part` edits before it and `max_edits - part` after it.
    probes = [
        (growth, part, shift)
        for growth in offsets
        for part in range(num_segments)
        for shift in offsets
        if abs(shift) <= part and abs(growth - shift) <= max_edits - part
    ]
    used_segments_df = _explode_segments(
        undefined_df.withColumn("used", _normalize_value("used_value")),
        "used",
        probes,
        num_segments,
    )
    allowed_segments_df = _explode_segments(
        allowed_df.withColumn("defined", _normalize_value(VALUE)),
        "defined",
        [(0, part, 0) for part in range(num_segments)],
        num_segments,
    )
    candidate = struct(
        levenshtein("used", "defined").alias("edit_distance"),
        col(VALUE).alias("suggested_value"),
    )
    best_matches_df = (
        lookup(
            used_segments_df,
            allowed_segments_df,
            [ANNOTATION, "length", "part", "segment"],
            spread_by=["used_value"],
        )
        .groupBy(ANNOTATION, "used_value")
        .agg(F.min(candidate).alias("nearest"))
        .select(
            ANNOTATION, "used_value", "nearest.suggested_value", "nearest.edit_distance"
        )
        .filter(col("edit_distance") <= max_edits)
    )
    return undefined_df.join(best_matches_df, [ANNOTATION, "used_value"], "left")


def build_correction_patch(records: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Return one row per cell that has a suggested correction, with its current and suggested values."""
    corrections_df = suggestions.dropna(subset=["suggested_value"]).select(
        ANNOTATION, "used_value", "suggested_value"
    )
    cells_df = unpivot_to_cells(
        records,
        [RECORD_ID],
        filter_annotation_names(corrections_df, records.columns),
        ANNOTATION,
        "used_value",
    )
    patch_df = lookup(
        cells_df, corrections_df, [ANNOTATION, "used_value"], spread_by=[RECORD_ID]
    )
    return patch_df.withColumnRenamed(ANNOTATION, "field_name")
