"""Data quality jobs for the registry: profiling, scorecards, rule mining and duplicate detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curarium.operators import duplicates, profiling
from curarium.operators.columns import drop_status_columns, require_columns
from curarium.operators.rules import mine_rules, find_rule_violations
from curarium.operators.vocabulary import get_categorical_fields
from curarium.sources.definitions import load_definitions
from curarium.sources.registry import load_dictionary, load_registry
from curarium.sources.tables import DataDir
from curarium.sources.versions import new_version

RULE_FIELDS = (
    "diagnosis",
    "tissue",
    "tumor_status",
    "preservation",
    "material",
    "extraction_kit",
    "assay_type",
    "platform",
    "read_layout",
    "read_length",
)


def column_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile every registry column for missing values, placeholders and cardinality, to inform column pruning."""
    return profiling.column_profile(load_registry(spark, data_dir))


def irregular_value_formats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find ids, dates and numbers that deviate from their field's usual format, which the vocabulary cannot validate."""
    records = drop_status_columns(load_registry(spark, data_dir))
    free_text_fields = records.drop(
        *get_categorical_fields(records, load_definitions(spark, data_dir))
    ).columns
    return profiling.find_irregular_formats(records, free_text_fields)


def approx_field_cardinality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the number of distinct values in each field, per lab and overall."""
    return profiling.estimate_field_cardinality(load_registry(spark, data_dir))


def group_quality_scorecard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score every lab on the completeness and validity of each form."""
    records = load_registry(spark, data_dir)
    return profiling.build_quality_scorecard(
        records, load_dictionary(spark, data_dir), load_definitions(spark, data_dir)
    )


def discover_field_levels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure each field's functional dependency on each entity id, to determine the level to audit it at."""
    return profiling.profile_functional_dependencies(load_registry(spark, data_dir))


def mine_annotation_rules(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    fields: Sequence[str] = RULE_FIELDS,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
) -> DataFrame:
    """Mine high-confidence association rules between annotation values, and write the records that violate them."""
    records = require_columns(load_registry(spark, data_dir), fields, "the registry")
    with new_version(spark, out_dir) as version:
        rules = version.write(
            "rules", mine_rules(records, fields, min_support, min_confidence)
        )
        version.write("violations", find_rule_violations(records, rules, fields))
    return rules


def duplicate_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find datasets that were registered more than once under different ids."""
    return duplicates.duplicate_records(load_registry(spark, data_dir))


def near_duplicate_records(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    first_field: str = "subject_id",
    last_field: str = "qc_score",
    threshold: float = 0.9,
) -> DataFrame:
    """Find near-duplicate record pairs, comparing the columns from ``first_field`` through ``last_field``."""
    records = require_columns(
        load_registry(spark, data_dir), [first_field, last_field], "the registry"
    )
    fields = records.columns[
        records.columns.index(first_field) : records.columns.index(last_field) + 1
    ]
    return duplicates.near_duplicate_records(records, fields, threshold)
