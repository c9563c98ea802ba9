"""Audits of the relationships between subject, specimen and material ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
)

from curarium.functions.cells import weighted_mode, empty_as_null, missing_as_null
from curarium.model import (
    ENTITY_IDS,
    EXTERNAL_SPECIMEN_ID,
    MATERIAL_ID,
    RECORD_ID,
    SPECIMEN_ID,
    SUBJECT_ID,
)
from curarium.runtime.scratch import materialize
from curarium.scaling.graphs import connected_components
from curarium.scaling.skew import lookup

# (child, parent) id columns. Each child id should map to exactly one parent id.
PARENT_LINKS = (
    (MATERIAL_ID, SPECIMEN_ID),
    (SPECIMEN_ID, SUBJECT_ID),
    (EXTERNAL_SPECIMEN_ID, SPECIMEN_ID),
)


def hierarchy_violations(
    records: DataFrame, links: Sequence[tuple[str, str]] = PARENT_LINKS
) -> DataFrame:
    """Return the child ids that map to multiple parents, along with the most frequent parent of each."""
    edges = [
        struct(
            lit(child).alias("child_field"),
            empty_as_null(child).alias("child_id"),
            lit(parent).alias("parent_field"),
            empty_as_null(parent).alias("parent_id"),
        )
        for child, parent in links
    ]
    group_keys = ["child_field", "child_id", "parent_field"]
    return (
        records.select(inline(array(*edges)))
        .dropna()
        .groupBy(*group_keys, "parent_id")
        .agg(count("*").alias("records"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("parent_count"),
            F.sum("records").alias("record_count"),
            weighted_mode("parent_id", "records").alias("main_parent"),
            (F.sum("records") - F.max("records")).alias("stray_records"),
        )
        .filter("parent_count > 1")
    )


def identity_clusters(
    records: DataFrame, id_columns: Sequence[str] = ENTITY_IDS
) -> DataFrame:
    """Assign each record to a cluster of records that are transitively connected by shared ids.

    A record's graph node is its first non-missing id, normally its subject id. Records with the same
    node are already in one cluster, so only ids shared by multiple nodes are passed to the connected
    components search. In a clean registry that is a small fraction.
    """
    prefixed_ids = [
        concat(lit(f"{index}:"), missing_as_null(name))
        for index, name in enumerate(id_columns)
    ]
    node = coalesce(*prefixed_ids, concat(lit("record:"), RECORD_ID)).alias("node")

    other_ids = explode(array(*prefixed_ids[1:]).cast("array<string>")).alias(
        "shared_id"
    )
    id_occurrences = records.select(RECORD_ID, node, other_ids).filter(
        "shared_id IS NOT NULL"
    )
    shared_ids = materialize(
        id_occurrences.groupBy("shared_id")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("greatest"))
        .filter("neighbour < greatest")
    )
    edges = lookup(id_occurrences, shared_ids, ["shared_id"], spread_by=[RECORD_ID])
    components = connected_components(edges.select("node", "neighbour"))

    members = records.select(
        RECORD_ID, node, missing_as_null(SUBJECT_ID).alias(SUBJECT_ID)
    )
    labelled = lookup(members, components, ["node"], "left", spread_by=[RECORD_ID])
    labelled = materialize(
        labelled.select(
            RECORD_ID, SUBJECT_ID, coalesce("component", "node").alias("component")
        )
    )
    clusters = labelled.groupBy("component").agg(
        F.min(RECORD_ID).alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_distinct(SUBJECT_ID).alias("subject_count"),
    )
    return lookup(
        labelled.drop(SUBJECT_ID), clusters, ["component"], spread_by=[RECORD_ID]
    ).drop("component")
