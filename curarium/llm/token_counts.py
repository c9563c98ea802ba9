"""Count tokens without materializing token ids, tokenizing each distinct pre-token of a corpus once.

1. Tasks read the texts once, in blocks. Each document is reduced to the frequencies of its pre-tokens,
   which are dictionary-encoded per block, and the block's vocabulary is hash-partitioned into shards.
2. Each shard receives its part of every vocabulary and counts the subword tokens of each distinct pre-token.
3. The counts are joined to the frequencies by block and summed per document.

Document text is never shuffled. A pre-token is shuffled once per block regardless of its frequency, and
block size is bounded, so neither a very common word nor a large group of duplicates creates a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curarium.functions.sql import quote
from curarium.llm.batches import (
    Batches,
    lengths_to_offsets,
    iter_text_slices,
    to_byte_buffer,
)
from curarium.llm.pre_tokens import BroadcastTokenizer
from curarium.runtime.scratch import materialize
from curarium.runtime.session import get_shuffle_partitions

# Target block size, including a fixed overhead per row.
BLOCK_BYTES = 16 << 20
# A shard's count cache is cleared above this size, which only happens with too few shuffle partitions.
REMEMBERED_BYTES = 128 << 20
_ENTRY_BYTES = 128
_PRE_TOKEN_COUNTS_SCHEMA = "block bigint, n_bytes bigint, frequencies binary, shard int, lengths binary, spellings binary"


class _IntArrayCodec:
    """Compresses integer arrays. Bytes are grouped by significance first, as the high-order ones are mostly 0."""

    def __init__(self) -> None:
        self.compress = zstandard.ZstdCompressor(1).compress
        self.decompress = zstandard.ZstdDecompressor().decompress

    def pack(self, values: np.ndarray) -> bytes:
        return self.compress(
            values.astype("<u4").ravel().view(np.uint8).reshape(-1, 4).T.tobytes()
        )

    def unpack(self, packed: bytes) -> np.ndarray:
        return (
            np.frombuffer(self.decompress(packed), np.uint8)
            .reshape(4, -1)
            .T.ravel()
            .view("<u4")
        )


class _PreTokenCounts(NamedTuple):
    """Pre-token frequencies for a batch of rows, without the text. ``sizes`` counts each row's distinct pre-tokens."""

    rows: pa.RecordBatch
    vocabulary: pa.Array
    sizes: np.ndarray
    codes: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.RecordBatch, pre_tokens: pa.Array, row_offsets: np.ndarray
    ) -> _PreTokenCounts:
        encoded = pre_tokens.dictionary_encode()
        row_indices = np.repeat(np.arange(len(rows)), np.diff(row_offsets))
        entries, frequencies = np.unique(
            row_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        sizes = np.bincount(entries >> 32, minlength=len(rows))
        return cls(
            rows,
            encoded.dictionary,
            sizes,
            entries.astype(np.uint32),
            frequencies.astype(np.uint32),
        )


def _iter_blocks(
    batches: Batches, tokenizer: BroadcastTokenizer
) -> Iterator[list[_PreTokenCounts]]:
    block, block_bytes = [], 0
    for batch in batches:
        passthrough = batch.drop_columns("text")
        offset = 0
        for texts in iter_text_slices(batch["text"]):
            # Copy the rows, because a slice would keep the whole batch and its texts in memory.
            rows = passthrough.take(np.arange(offset, offset + len(texts)))
            block.append(_PreTokenCounts.of(rows, *tokenizer.load().cut(texts)))
            offset += len(texts)
            block_bytes += texts.nbytes + rows.nbytes + _ENTRY_BYTES * len(rows)
            if block_bytes >= BLOCK_BYTES:
                yield block
                block, block_bytes = [], 0
    if block:
        yield block


def _serialize_block(
    block: list[_PreTokenCounts], shard_count: int
) -> Iterator[dict[str, pa.Array]]:
    """Yield a block's document columns, then its vocabulary columns. Pre-token codes are assigned in shard order."""
    codec = _IntArrayCodec()
    merged = pa.concat_arrays(
        [counts.vocabulary for counts in block]
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, merged.dictionary.to_numpy(zero_copy_only=False)),
        np.uint32,
    )
    shard_order = np.argsort(hashes % shard_count, stable=True)
    block_codes = np.argsort(shard_order)[merged.indices.to_numpy()]

    for counts, base in zip(
        block,
        lengths_to_offsets([len(counts.vocabulary) for counts in block]),
        strict=False,
    ):
        codes, row_offsets = block_codes[base + counts.codes], lengths_to_offsets(
            counts.sizes
        )
        order = np.argsort(
            np.repeat(np.arange(len(counts.rows)), counts.sizes) << 32 | codes
        )
        codes = codes[order]
        row_starts = row_offsets[:-1][counts.sizes > 0]
        entries = np.stack([np.diff(codes, prepend=0), counts.frequencies[order]])
        entries[0, row_starts] = codes[row_starts]
        packed = pa.array(
            [
                codec.pack(entries[:, start:stop])
                for start, stop in pairwise(row_offsets.tolist())
            ]
        )
        yield dict(zip(counts.rows.column_names, counts.rows.columns, strict=True)) | {
            "frequencies": packed
        }

    data, offsets = to_byte_buffer(merged.dictionary.take(shard_order))
    shards, sizes = np.unique(hashes % shard_count, return_counts=True)
    shard_offsets = [
        offsets[start : stop + 1] for start, stop in pairwise(lengths_to_offsets(sizes))
    ]
    yield {
        "shard": pa.array(shards, pa.int32()),
        "lengths": pa.array(
            [codec.pack(np.diff(bounds)) for bounds in shard_offsets], pa.binary()
        ),
        "spellings": pa.array(
            [codec.compress(data[bounds[0] : bounds[-1]]) for bounds in shard_offsets],
            pa.binary(),
        ),
    }


def _count_pre_tokens(
    texts: DataFrame,
    passthrough: StructType,
    tokenizer: BroadcastTokenizer,
    shard_count: int,
) -> DataFrame:
    """Return one row per document with its ``frequencies``, and one per block and ``shard`` with its pre-tokens."""
    schema = StructType([*passthrough, *StructType.fromDDL(_PRE_TOKEN_COUNTS_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def count_partition(batches: Batches) -> Batches:
        for block_id, block in enumerate(
            _iter_blocks(batches, tokenizer), TaskContext.get().partitionId() << 32
        ):
            for columns in _serialize_block(block, shard_count):
                n_rows = len(next(iter(columns.values())))
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type) for field in arrow_schema
                }
                yield pa.record_batch(
                    null_columns | columns | {"block": pa.repeat(block_id, n_rows)}
                )

    return texts.mapInArrow(count_partition, schema)


def _count_subword_tokens(
    vocabularies: DataFrame, tokenizer: BroadcastTokenizer, shard_count: int
) -> DataFrame:
    """Return one row per block and shard, with the subword token count of each pre-token in ``pieces``."""

    def count_shard(batches: Batches) -> Batches:
        codec, count_subwords, cache, cache_bytes = (
            _IntArrayCodec(),
            tokenizer.load().count,
            {},
            0,
        )
        for batch in batches:
            packed_counts = []
            for lengths, packed_data in zip(
                batch["lengths"], batch["spellings"], strict=True
            ):
                if cache_bytes > REMEMBERED_BYTES:
                    cache, cache_bytes = {}, 0
                data, offsets = codec.decompress(
                    packed_data.as_py()
                ), lengths_to_offsets(codec.unpack(lengths.as_py()))
                pre_tokens = [
                    data[start:stop] for start, stop in pairwise(offsets.tolist())
                ]
                for uncached in (
                    pre_token for pre_token in pre_tokens if pre_token not in cache
                ):
                    cache[uncached] = count_subwords(uncached)
                    cache_bytes += len(uncached) + _ENTRY_BYTES
                packed_counts.append(
                    codec.pack(np.fromiter(map(cache.get, pre_tokens), np.uint32))
                )
            yield batch.select(["block", "shard"]).append_column(
                "pieces", pa.array(packed_counts, pa.binary())
            )

    partitioned = vocabularies.select(
        "block", "shard", "lengths", "spellings"
    ).repartitionById(shard_count, "shard")
    return partitioned.mapInArrow(count_shard, "block bigint, shard int, pieces binary")


def _sum_block_token_counts(documents: pa.Table, answers: pa.Table) -> pa.Table:
    codec = _IntArrayCodec()
    shard_counts = map(codec.unpack, answers.sort_by("shard")["pieces"].to_pylist())
    subword_counts = np.concatenate([np.zeros(0, np.int64), *shard_counts])
    entries = (
        codec.unpack(packed).reshape(2, -1)
        for packed in documents["frequencies"].to_pylist()
    )
    totals = pa.array(
        [
            subword_counts[deltas.cumsum()] @ frequencies
            for deltas, frequencies in entries
        ],
        pa.int64(),
    )
    return documents.drop_columns(["block", "frequencies"]).append_column(
        "n_tokens", totals
    )


def count_tokens(
    documents: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Replace the text column with its UTF-8 size ``n_bytes`` and its token count ``n_tokens``.

    The count matches the tokenizer library's result for the whole text, without BOS or EOS tokens,
    truncation or padding. Special token strings in the text get the library's default handling.

    Returns one row per input row, including duplicates, and needs no id column. Null and empty texts
    have 0 bytes and 0 tokens, and empty input gives empty output. Each text is pre-tokenized in one
    pass, so a very long one needs about 20 times its size in memory. Other columns pass through, except
    that existing ``n_bytes`` and ``n_tokens`` columns are replaced.

    Args:
        tokenizer_path: A sentencepiece ``.model`` file or a tokenizers ``.json`` file. It is
            read on the driver, so executors need no copy.
    """
    spark = documents.sparkSession
    added = StructType.fromDDL("n_bytes bigint, n_tokens bigint")
    tokenizer = BroadcastTokenizer.read(spark, tokenizer_path)
    shard_count = get_shuffle_partitions(spark)
    names = documents.drop(text, *added.names).columns
    text_column = col(quote(text)).cast("string")
    texts = documents.select(
        *(col(quote(name)).alias(f"column_{i}") for i, name in enumerate(names)),
        coalesce(octet_length(text_column), lit(0)).cast("bigint").alias("n_bytes"),
        make_valid_utf8(text_column).alias("text"),
    )
    passthrough = texts.drop("n_bytes", "text").schema.toNullable()
    # Materialize document and vocabulary rows together so their block ids and codes stay consistent on task retries.
    pre_token_counts = materialize(
        _count_pre_tokens(texts, passthrough, tokenizer, shard_count)
    )
    frequencies = pre_token_counts.filter("shard IS NULL").select(
        *passthrough.names, "n_bytes", "block", "frequencies"
    )
    subword_counts = _count_subword_tokens(
        pre_token_counts.filter("shard IS NOT NULL"), tokenizer, shard_count
    )
    cogrouped = frequencies.groupBy("block").cogroup(subword_counts.groupBy("block"))
    return cogrouped.applyInArrow(
        _sum_block_token_counts, StructType([*passthrough, *added])
    ).toDF(*names, *added.names)
