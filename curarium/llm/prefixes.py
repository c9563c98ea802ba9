"""Exact prefix filtering for documents that sketches cannot distinguish, such as templated pages (Xiao et al., 2008).

Shingles are globally ordered by document frequency, rarest first. For two similar sets, the suffix of each
that starts at their first common shingle must contain their entire intersection, so a document only needs
to be indexed by a short prefix of its shingles. If that prefix is unique to the document, it produces no
candidate pairs, however much else it shares with other documents. Shingles that occur in exactly the same
documents are grouped before any shuffle, so a template's shingles are shuffled once per batch of documents.
Their counts are joined back to that batch, and only each document's prefix is expanded into rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, collect_list, expr, struct, xxhash64

from curarium.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from curarium.llm.hyperminhash import shingle_sets
from curarium.llm.joins import MaterializedTable
from curarium.runtime.scratch import materialize

_PARTS_SCHEMA = """batch bigint, part bigint,
    holders array<struct<id: bigint, text_id: bigint, size: bigint>>, shingles array<bigint>"""
_PREFIXES_SCHEMA = "bucket bigint, id bigint, size bigint, onwards bigint"


def _group_shingles_by_documents(
    documents: pa.RecordBatch, doc_shingles: list[np.ndarray]
) -> pa.RecordBatch:
    """Group a batch's shingles by the set of documents containing them. ``part`` is the XOR of those text ids."""
    sizes = np.array(list(map(len, doc_shingles)))
    shingles = np.concatenate(doc_shingles).view(np.int64)
    order = np.argsort(shingles)
    doc_indices = np.repeat(np.arange(len(doc_shingles)), sizes)[order]
    unique_shingles, starts, doc_counts = np.unique(
        shingles[order], return_index=True, return_counts=True
    )
    shingle_part_ids = np.bitwise_xor.reduceat(
        documents["text_id"].to_numpy()[doc_indices], starts
    )
    part_ids, first_indices, part_sizes = np.unique(
        shingle_part_ids, return_index=True, return_counts=True
    )
    postings = documents.append_column("size", pa.array(sizes)).take(
        doc_indices[concat_ranges(starts[first_indices], doc_counts[first_indices])]
    )
    return pa.record_batch(
        {
            "batch": np.full(len(part_ids), documents["text_id"][0].as_py(), np.int64),
            "part": part_ids,
            "holders": pa.ListArray.from_arrays(
                lengths_to_offsets(doc_counts[first_indices]),
                postings.to_struct_array(),
            ),
            "shingles": pa.ListArray.from_arrays(
                lengths_to_offsets(part_sizes),
                unique_shingles[np.argsort(shingle_part_ids)],
            ),
        }
    )


def _find_shared_runs(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each part's ``runs``: the ``count`` of its shingles shared by the same ``n`` texts, keyed by ``bucket``."""

    def group_shingles(batches: Batches) -> Batches:
        for batch in batches:
            documents = batch.drop_columns("payload")
            for text_slice in iter_text_slices(batch["payload"]):
                yield _group_shingles_by_documents(
                    documents[: len(text_slice)],
                    shingle_sets(text_slice, shingle_words),
                )
                documents = documents[len(text_slice) :]

    keyed_df = texts.select("id", xxhash64("id", "payload").alias("text_id"), "payload")
    parts_df = materialize(keyed_df.mapInArrow(group_shingles, _PARTS_SCHEMA))
    shingles_df = parts_df.selectExpr(
        "part", "size(holders) AS held", "explode(shingles) AS shingle"
    )
    frequencies_df = shingles_df.groupBy("shingle").agg(
        F.sum("held").alias("n"), bit_xor("part").alias("bucket")
    )
    shared_df = MaterializedTable.of(frequencies_df.filter("n > 1")).attach(
        shingles_df, ["shingle"], "inner", spread_by=["part"]
    )
    counts_df = shared_df.groupBy("part", "n", "bucket").count()
    runs_df = counts_df.groupBy("part").agg(
        collect_list(struct("n", "bucket", "count")).alias("runs")
    )
    return runs_df.join(parts_df, "part").select("batch", "holders", "runs")


def _compute_prefixes(parts: pa.Table, min_percent: int) -> pa.Table:
    """For each text in a batch, return the runs whose suffix size (``onwards``) is at least ``min_percent`` of its shingles.

    A text has no more runs than shingles, so the work is bounded by the batch size.
    """
    postings, runs = (parts[name].combine_chunks() for name in ("holders", "runs"))
    ids, text_ids, sizes = (
        column.to_numpy() for column in postings.flatten().flatten()
    )
    doc_freqs, buckets, counts = (
        column.to_numpy() for column in runs.flatten().flatten()
    )
    doc_counts = postings.value_lengths().to_numpy()
    frequent_first = np.lexsort((buckets, -doc_freqs))
    part_idx = runs.value_parent_indices().to_numpy()[frequent_first]
    posting_idx = concat_ranges(
        lengths_to_offsets(doc_counts)[part_idx], doc_counts[part_idx]
    )
    run_idx = np.repeat(frequent_first, doc_counts[part_idx])
    text_order = np.argsort(text_ids[posting_idx], kind="stable")
    posting_idx = posting_idx[text_order]
    run_idx = run_idx[text_order]
    _, starts, lengths = np.unique(
        text_ids[posting_idx], return_index=True, return_counts=True
    )
    cumulative_counts = lengths_to_offsets(counts[run_idx])
    suffix_sizes = cumulative_counts[1:] - np.repeat(cumulative_counts[starts], lengths)
    in_prefix = 100 * suffix_sizes >= min_percent * sizes[posting_idx]
    posting_idx = posting_idx[in_prefix]
    run_idx = run_idx[in_prefix]
    return pa.table(
        {
            "bucket": buckets[run_idx],
            "id": ids[posting_idx],
            "size": sizes[posting_idx],
            "onwards": suffix_sizes[in_prefix],
        }
    )


def assign_prefix_buckets(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return ``(bucket, id, is_early)`` rows for distinct ``(id, payload)`` rows.

    Any two texts that are at least ``min_percent`` similar share a bucket in which one of them has ``is_early`` set.
    """
    batches = _find_shared_runs(texts, shingle_words).groupBy("batch")
    prefixes_df = batches.applyInArrow(
        lambda parts: _compute_prefixes(parts, min_percent), _PREFIXES_SCHEMA
    )
    # With an overlap of at most ``onwards`` shingles, a set can only match sets of at most ``room`` shingles.
    max_match_size = expr(
        f"(onwards * {100 + min_percent} - size * {min_percent}L) DIV {min_percent}"
    ).alias("room")
    members_df = materialize(prefixes_df.select("bucket", "id", "size", max_match_size))
    # The smaller set of a similar pair always satisfies ``size <= room``, which defines ``is_early``.
    min_sizes_df = (
        members_df.filter("size <= room")
        .groupBy("bucket")
        .agg(F.min("size").alias("smallest"))
    )
    candidates_df = (
        MaterializedTable.of(min_sizes_df)
        .attach(members_df, ["bucket"], "inner", spread_by=["id"])
        .filter("smallest <= room")
    )
    return candidates_df.selectExpr("bucket", "id", "size <= room AS is_early")
