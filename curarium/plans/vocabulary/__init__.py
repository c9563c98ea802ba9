"""Jobs that keep the controlled vocabulary and the registry in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curarium.operators import vocabulary
from curarium.operators.corrections import (
    MAX_EDIT_DISTANCE,
    build_correction_patch,
    suggest_corrections,
)
from curarium.sources.definitions import load_definitions, parse_documents
from curarium.sources.registry import load_registry
from curarium.sources.tables import DataDir, read_table
from curarium.sources.versions import new_version


def merge_definition_documents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the sorted vocabulary from its two JSON documents of annotations and allowed values."""
    return vocabulary.merge_definitions(
        *parse_documents(read_table(spark, data_dir, "vocab_documents"))
    )


def undefined_annotations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a template of the values and fields that records use but the vocabulary does not define."""
    return vocabulary.undefined_annotations(
        load_registry(spark, data_dir), load_definitions(spark, data_dir)
    )


def unused_annotations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the definitions that can be removed because their field is no longer in the registry."""
    return vocabulary.unused_annotations(
        load_registry(spark, data_dir), load_definitions(spark, data_dir)
    )


def used_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the distinct values of each annotation with their record counts."""
    return vocabulary.used_values(load_registry(spark, data_dir))


def unused_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the allowed values that no record uses, as candidates for removal from the vocabulary."""
    return vocabulary.unused_values(
        load_registry(spark, data_dir), load_definitions(spark, data_dir)
    )


def suggest_value_corrections(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    max_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Fuzzy-match misspelt categorical values to the nearest allowed value, and write the corrections as a patch."""
    records = load_registry(spark, data_dir)
    with new_version(spark, out_dir) as version:
        corrections = suggest_corrections(
            records, load_definitions(spark, data_dir), max_edits
        )
        suggestions = version.write("suggestions", corrections)
        version.write("patch", build_correction_patch(records, suggestions))
    return suggestions


def vocabulary_edition_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the values that the next vocabulary version adds or removes, with counts of affected records and labs."""
    proposed = vocabulary.join_definitions(
        *parse_documents(read_table(spark, data_dir, "vocab_documents"))
    )
    return vocabulary.compare_vocabulary_versions(
        load_registry(spark, data_dir), load_definitions(spark, data_dir), proposed
    )
