"""Compare each document's fingerprint with that of a revision, or of the next document by descending id.

Adjacent ids are mostly consecutive fetches, so their similarity reveals repeated content in a crawl.
To avoid a global sort in one task, documents are range-partitioned into slices by id, and each slice
receives a boundary row: a copy of the document that follows its last row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    get,
    lead,
    lit,
    percentile_approx,
    struct,
    when,
)

from curarium.functions import sql
from curarium.functions.sql import quote, unique_column_name
from curarium.llm.fingerprints import (
    SyncmerConfig,
    fingerprint_documents,
    fingerprint_similarity,
)
from curarium.llm.spans import null_as_empty
from curarium.runtime.session import get_shuffle_partitions
from curarium.scaling.skew import get_split_count

_MIN_ID = -(2**63)


def _id_array_literal(ids: Sequence[int]) -> Column:
    return expr(sql.array([f"{doc_id}L" for doc_id in ids], "bigint"))


def _find_slice_index(upper_bounds: Sequence[int], doc_id: Column) -> Column:
    """Binary search the ascending ``upper_bounds`` for the index of the first that is at least ``doc_id``."""
    steps = lit(
        [1 << level for level in reversed(range(len(upper_bounds).bit_length() + 1))]
    )
    bounds = _id_array_literal(upper_bounds)
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(
            get(bounds, idx + step - 1) < doc_id, idx + step
        ).otherwise(idx),
    )


def _partition_by_id_range(
    documents: DataFrame, doc_id: Column, slice_col: str, is_copy_col: str
) -> DataFrame:
    num_slices = get_split_count(documents.sparkSession)
    quantiles = expr(sql.array([f"{i / num_slices}D" for i in range(1, num_slices)]))
    split_points = (
        documents.agg(percentile_approx(doc_id, quantiles, 10 * num_slices)).first()[0]
        or []
    )
    # Percentiles are computed as doubles and may not be actual ids, so look up each slice's true maximum id.
    max_ids = sorted(
        max_id
        for _, max_id in documents.groupBy(_find_slice_index(split_points, doc_id))
        .agg(F.max(doc_id))
        .collect()
    )
    copy_flags = when(
        get(_id_array_literal(max_ids), slice_col) == doc_id, lit([False, True])
    ).otherwise(lit([False]))
    with_copies = documents.withColumn(
        slice_col, _find_slice_index(max_ids, doc_id)
    ).withColumn(is_copy_col, explode(copy_flags))
    assigned = with_copies.withColumn(
        slice_col,
        (col(slice_col) + col(is_copy_col).cast("int")) % max(len(max_ids), 1),
    )
    return assigned.repartition(
        get_shuffle_partitions(documents.sparkSession), slice_col
    )


def compare_with_next(
    documents: DataFrame,
    syncmers: SyncmerConfig = SyncmerConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Fingerprint every document and add ``next_text`` and ``near_next``, its similarity to the next document.

    The next document has the next lower id, wrapping around from the last to the first. Rows that share an
    id are ordered by text within a single task, and null ids sort last. A null text is treated as empty.
    Each input row gives one output row, and existing columns with the output names are overwritten.
    """
    doc_id = coalesce(col(quote(id_column)).cast("bigint"), lit(_MIN_ID))
    content = null_as_empty(col(quote(text)))
    slice_col, is_copy_col, next_col = (
        unique_column_name(base_name, documents.columns)
        for base_name in ("_slice", "_visits", "_next")
    )
    fingerprinted = fingerprint_documents(
        _partition_by_id_range(documents, doc_id, slice_col, is_copy_col),
        syncmers,
        text,
    )
    window = Window.partitionBy(slice_col).orderBy(is_copy_col, doc_id.desc(), content)
    next_document = lead(
        struct(content.alias("text"), col("anchors.hash").alias("hashes"))
    ).over(window)
    paired = fingerprinted.withColumn(next_col, next_document).filter(~col(is_copy_col))
    similarity = fingerprint_similarity(col("anchors.hash"), col(next_col)["hashes"])
    return paired.withColumns(
        {"next_text": col(next_col)["text"], "near_next": similarity}
    ).drop(next_col)


def compare_with_revision(
    fingerprinted: DataFrame,
    revision_col: str,
    syncmers: SyncmerConfig = SyncmerConfig(),
) -> DataFrame:
    """Fingerprint a second text column of documents that already have ``anchors``, and add the similarity of the two.

    For a column named ``edited``, this adds ``edited_anchors``, ``edited_fingerprint`` and ``near_edited``.
    """
    with_revision = fingerprint_documents(
        fingerprinted, syncmers, revision_col, f"{revision_col}_"
    )
    return with_revision.withColumn(
        f"near_{revision_col}",
        fingerprint_similarity(
            col("anchors.hash"), col(f"{revision_col}_anchors.hash")
        ),
    )
