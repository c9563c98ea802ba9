"""Detect and remove benchmark contamination in training text.

The benchmark's normalised word n-grams are broadcast as a hash set. Every document n-gram is looked
up in it, and each hit is verified word by word to rule out hash collisions. The corpus is not
shuffled. A benchmark that exceeds the broadcast limit is processed in chunks, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from curarium.llm.batches import add_arrow_columns, concat_ranges, to_byte_buffer
from curarium.llm.joins import MaterializedTable
from curarium.llm.spans import merge_spans, replace_spans
from curarium.llm.words import NON_ALPHANUMERIC, WordBatch, run_hashes, split_words
from curarium.runtime.scratch import materialize

MAX_BROADCAST_BYTES = 8 << 20
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MATCHES_SCHEMA = f"n_words bigint, hit_words {_SPANS_TYPE}, passages {_SPANS_TYPE}, item_ids array<string>"
_ARRAY_COLUMNS = ("hit_words", "passages", "item_ids")
_SLOTS_PER_WINDOW = 16
_DIGEST = "_text_digest"
_EARLIER = "_earlier_hits"

BenchmarkItems = list[tuple[str | None, str]]


def _build_benchmark_index(items: BenchmarkItems, ngram_size: int) -> dict:
    """Build the benchmark vocabulary and one lookup table per n-gram width, as plain data that can be broadcast."""
    item_ids, texts = zip(*items, strict=True) if items else ((), ())
    words = split_words(pa.array(texts, pa.large_string()), NON_ALPHANUMERIC)
    word_counts = np.diff(words.borders)
    widths = np.minimum(word_counts, ngram_size)
    tables = {}
    for width in np.unique(widths[widths > 0]).tolist():
        item_indices = np.flatnonzero(widths == width)
        ngram_counts = word_counts[item_indices] - width + 1
        ngrams = words.codes[
            concat_ranges(words.borders[item_indices], ngram_counts)[:, None]
            + np.arange(width)
        ]
        hashes = run_hashes(ngrams, width)[:, 0]
        order = np.argsort(hashes)
        ngrams, hashes = ngrams[order], hashes[order]
        distinct_indices = np.flatnonzero(
            np.append(True, (ngrams[1:] != ngrams[:-1]).any(axis=1))
        )
        slots = np.zeros(
            1 << (_SLOTS_PER_WINDOW * len(distinct_indices)).bit_length(), bool
        )
        slots[hashes & np.uint64(len(slots) - 1)] = True
        tables[width] = {
            "slots": slots,
            "hashes": hashes[distinct_indices],
            "words": ngrams[distinct_indices],
            "item_borders": np.append(distinct_indices, len(ngrams)),
            "items": np.repeat(item_indices, ngram_counts)[order].astype(np.int32),
        }
    return {
        "vocabulary": words.vocabulary,
        "names": pa.array(item_ids, pa.string()),
        "tables": tables,
    }


def _find_verified_hits(
    codes: np.ndarray, offsets: np.ndarray, width: int, table: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and table index of each matching n-gram. Hits never cross a text boundary."""
    hashes = run_hashes(codes, width)
    starts = np.flatnonzero(
        table["slots"][(hashes & np.uint64(len(table["slots"]) - 1)).view(np.int64)]
    )
    starts = starts[
        starts + width <= offsets[np.searchsorted(offsets, starts, "right")]
    ]
    first, stop = (
        np.searchsorted(table["hashes"], hashes[starts], side)
        for side in ("left", "right")
    )
    starts, ngram_indices = np.repeat(starts, stop - first), concat_ranges(
        first, stop - first
    )
    verified = (
        codes[starts[:, None] + np.arange(width)] == table["words"][ngram_indices]
    ).all(axis=1)
    return starts[verified], ngram_indices[verified]


def _group_by_text(
    text_indices: np.ndarray, values: pa.Array, text_count: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(text_count + 1)).astype(np.int32),
        values,
    )


def _build_hit_spans(
    texts: pa.Array, words: WordBatch, hit_ends: np.ndarray
) -> list[pa.ListArray]:
    """Merge each text's overlapping hits into word and code point spans. A hit at word ``i`` ends at ``hit_ends[i]``."""
    starts = np.flatnonzero(hit_ends)
    ends = np.maximum.accumulate(hit_ends[starts])
    is_span_start = starts >= np.append(0, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_indices = np.searchsorted(words.borders, starts, "right") - 1
    data, text_offsets = to_byte_buffer(texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    word_spans = np.stack([starts, ends]) - words.borders[text_indices]
    char_spans = to_char_offsets(
        np.stack([words.starts[starts], words.ends[ends - 1]])
    ) - to_char_offsets(text_offsets[text_indices])
    spans = (
        pa.StructArray.from_arrays([*bounds.astype(np.int32)], ["start", "end"])
        for bounds in (word_spans, char_spans)
    )
    return [_group_by_text(text_indices, values, len(texts)) for values in spans]


def _scan(texts: pa.Array, index: dict) -> tuple:
    words = split_words(texts, NON_ALPHANUMERIC)
    unknown_code = len(index["vocabulary"])
    item_count = max(len(index["names"]), 1)
    codes = pc.fill_null(
        pc.index_in(words.vocabulary, index["vocabulary"]), unknown_code
    ).to_numpy()[words.codes]
    hit_ends = np.zeros(len(codes), np.int64)
    text_item_keys = [np.empty(0, np.int64)]
    for width, table in sorted(index["tables"].items()):
        starts, ngram_indices = _find_verified_hits(codes, words.borders, width, table)
        hit_ends[starts] = starts + width
        text_indices = np.searchsorted(words.borders, starts, "right") - 1
        text_indices, ngram_indices = np.divmod(
            np.unique(text_indices * len(table["words"]) + ngram_indices),
            len(table["words"]),
        )
        first = table["item_borders"][ngram_indices]
        stop = table["item_borders"][ngram_indices + 1]
        text_item_keys.append(
            np.repeat(text_indices, stop - first) * item_count
            + table["items"][concat_ranges(first, stop - first)]
        )
    text_indices, item_indices = np.divmod(
        np.unique(np.concatenate(text_item_keys)), item_count
    )
    item_ids = _group_by_text(
        text_indices, index["names"].take(item_indices), len(texts)
    )
    return np.diff(words.borders), *_build_hit_spans(texts, words, hit_ends), item_ids


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[BenchmarkItems]:
    """Yield one or more chunks of items, each up to ``max_bytes``. An oversized item gets its own chunk."""
    chunk, chunk_bytes = [], 0
    items_df = benchmark.filter("text IS NOT NULL").selectExpr(
        "CAST(item_id AS string)", "text", "octet_length(text)"
    )
    for item_id, text, text_bytes in items_df.toLocalIterator():
        if chunk and chunk_bytes + text_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text))
        chunk_bytes += text_bytes + 1
    yield chunk


def _with_hits(documents: DataFrame, index: Broadcast) -> DataFrame:
    return add_arrow_columns(
        documents, col("text"), lambda texts: _scan(texts, index.value), _MATCHES_SCHEMA
    )


def _count_covered_words(spans: Column) -> Column:
    return aggregate(
        merge_spans(spans),
        lit(0).cast("bigint"),
        lambda words, span: words + span["end"] - span["start"],
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the matching ``passages`` as code point spans, and the sorted ``item_ids``.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased.
    Each benchmark item ``(item_id, text)`` is split into n-grams of ``ngram_size`` words. A shorter item
    yields one n-gram, and an item without words yields none. Every word in a matching n-gram is a hit.

    Returns one row per ``(doc_id, text)`` input row, and null text has no words. Item ids are
    deduplicated; an item with a null id still matches but is not listed. Existing columns with the output
    names are overwritten, and others pass through. Empty input gives empty output, and an empty benchmark
    matches nothing. Long texts are not split, and scanning one uses about 30 times its size in memory.

    Args:
        max_broadcast_bytes: Maximum benchmark text per broadcast. The index is about 15 times larger.
            Each extra chunk costs another scan of the corpus, and only one chunk is held at a time.
    """
    text_col = col("text").cast("string")
    previous_hit_dfs = []
    for chunk, next_chunk in pairwise(
        chain(_split_benchmark(benchmark, max_broadcast_bytes), [None])
    ):
        index = documents.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(chunk, ngram_size)
        )
        if next_chunk is not None:
            hits_df = _with_hits(documents.select(text_col.alias("text")), index)
            hits_df = hits_df.filter(size("passages") > 0).select(
                sha2("text", 256).alias(_DIGEST), *_ARRAY_COLUMNS
            )
            previous_hit_dfs.append(materialize(hits_df.dropDuplicates([_DIGEST])))
            # The hits are materialized, so the broadcast is not needed again even if an executor is lost.
            index.destroy()

    scanned_df = _with_hits(
        documents.select(struct("*").alias("row"), text_col.alias("text")), index
    )
    if previous_hit_dfs:
        merged_hits = struct(
            *(flatten(collect_list(name)).alias(name) for name in _ARRAY_COLUMNS)
        ).alias(_EARLIER)
        hits_by_digest = MaterializedTable.of(
            reduce(DataFrame.union, previous_hit_dfs).groupBy(_DIGEST).agg(merged_hits)
        )
        keyed_df = scanned_df.withColumns(
            {_DIGEST: sha2("text", 256), "id": col("row.doc_id")}
        ).drop("text")
        scanned_df = hits_by_digest.attach(keyed_df, [_DIGEST], spread_by=["id"])
        scanned_df = scanned_df.withColumns(
            {
                name: concat(name, coalesce(col(_EARLIER)[name], array()))
                for name in _ARRAY_COLUMNS
            }
        )
    result_cols = {
        "n_words": col("n_words"),
        "n_hit": _count_covered_words(col("hit_words")),
        "passages": merge_spans(col("passages")),
        "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in result_cols
    ]
    return scanned_df.select(
        *passthrough_cols, *(value.alias(name) for name, value in result_cols.items())
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.0,
    ngram_size: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents whose fraction of matched words exceeds ``max_hit_share``. By default, any hit drops a document.

    In the remaining documents, each matching passage of ``text`` is replaced with a newline to keep the
    surrounding words separate. Rows without hits, including null and empty texts, and all other columns
    are unchanged. See :func:`find_contamination` for the matching rules.
    """
    wrapped_df = documents.select(struct("*").alias("whole"), "doc_id", "text")
    contamination_df = find_contamination(
        wrapped_df, benchmark, ngram_size, max_broadcast_bytes
    )
    retained_df = contamination_df.filter(
        col("n_hit") <= max_hit_share * col("n_words")
    )
    cleaned_row = col("whole").withField(
        "text", replace_spans(col("text"), col("passages"), "\n")
    )
    return retained_df.select(cleaned_row.alias("whole")).select("whole.*")
