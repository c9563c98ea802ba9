"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word.

The library's cost is per word, and most words in a corpus are repeats. Texts are therefore split into
segments at boundaries that no token can cross, the library encodes only the segments missing from the
worker's cache, and NumPy reassembles the ids in order. The result is identical to encoding each text whole.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from curarium.functions.sql import quote
from curarium.llm.batches import (
    to_binary_array,
    map_in_arrow_by_position,
    iter_text_slices,
    to_byte_buffer,
)

# A worker's cache of segments and their token ids is cleared when it exceeds this size.
REMEMBERED_BYTES = 80 << 20
MAX_TOKENIZER_BYTES = 256 << 20
_SLICE_BYTES = 4 << 20
_CHUNKS_PER_CALL = 256
# A word of Latin letters with a leading space, the most common kind of segment.
_PLAIN_WORD_PATTERN = r"\A [A-Za-zÀ-ÖØ-öø-ÿ][a-zß-öø-ÿ]*\z"
# Covers every kind of whitespace in every position, and characters whose normalization depends on context.
_PROBE_TEXT = (
    "It's  a\ttest , e.g., this.\n\n of Große Éléphants ÿ 12 345 "
    "e\u0301 \u0301x ΟΔΟΣ Σ\u00a0 x\u2003 \u3000y\x1f \r\n 日本 語 's !? ... end  "
)
_MULTIBYTE_WHITESPACE = [
    chr(code).encode() for code in range(128, 0x3001) if chr(code).isspace()
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments, and return the segments with the index of each text's first segment.

    Splits before a space or line feed that does not follow whitespace, and before a comma or period
    that follows a letter from a to z.
    """
    data, offsets = to_byte_buffer(texts)
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (
        before > ord(" ")
    )
    is_boundary[1:-1] |= (
        ((after == ord(",")) | (after == ord(".")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[
        after_multibyte[
            np.isin(
                suffixes,
                [int.from_bytes(space[-2:]) for space in _MULTIBYTE_WHITESPACE],
            )
        ]
    ] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class CachingEncoder:
    """A tokenizer wrapper that caches encoded segments. It adds no special tokens."""

    def __init__(self, definition: str, specials_as_text: bool = False) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = specials_as_text
        self._forget()
        self.spelling: dict[int, str] = {}
        self.by_word = self._works_by_word(json.loads(definition))

    def _forget(self) -> None:
        self.pieces, self.ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _works_by_word(self, config: dict) -> bool:
        """Check whether the tokenizer splits on whitespace first, so that segments can be encoded independently."""
        added = config["added_tokens"]
        contents = pa.array([token["content"] for token in added], pa.string())
        crosses_boundary = len(split_at_word_boundaries(contents)[0]) > len(
            added
        ) or any(token["rstrip"] for token in added)
        if (
            crosses_boundary
            or any(token["content"].isalpha() for token in added)
            or not config["pre_tokenizer"]
        ):
            return False
        # Record how each letter and a word's leading space appear after normalization and pre-tokenization.
        mapped = {
            text: "".join(self._pre_tokens([text]))
            for text in [" a", *(f" a{chr(code)}" for code in range(256))]
        }
        self.spelling = {
            code: mapped[f" a{chr(code)}"].removeprefix(mapped[" a"])
            for code in range(256)
        }
        self.spelling[ord(" ")] = mapped[" a"].removesuffix("a")
        probe = pa.array([_PROBE_TEXT])
        segments = (
            split_at_word_boundaries(probe)[0].cast(pa.large_string()).to_pylist()
        )
        return self._pre_tokens(segments) == self._pre_tokens(
            [_PROBE_TEXT]
        ) and self._by_piece(probe) == self._whole(probe)

    def _pre_tokens(self, texts: list[str]) -> list[str]:
        normalize = (
            self.tokenizer.normalizer.normalize_str
            if self.tokenizer.normalizer
            else str
        )
        return [
            word
            for text in texts
            for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(
                normalize(text)
            )
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._by_piece(texts) if self.by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        parts = [self.ids[:0]]
        for start in range(0, len(texts), _CHUNKS_PER_CALL):
            batch = (
                texts[start : start + _CHUNKS_PER_CALL]
                .cast(pa.large_string())
                .to_pylist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], self.ids.type)
            )
        return pa.concat_arrays(parts)

    def _new_pieces(self, segments: pa.Array) -> pa.ListArray:
        """Encode uncached segments. Plain words need no splitting and go straight to the model, which is 3x faster."""
        texts = segments.cast(pa.large_string())
        encode_word = self.tokenizer.model.tokenize
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        parts = [self._whole(texts.filter(~is_plain))]
        for words in batched(
            texts.filter(is_plain).to_numpy(zero_copy_only=False), _CHUNKS_PER_CALL
        ):
            ids = [
                [token.id for token in encode_word(word.translate(self.spelling))]
                for word in words
            ]
            parts.append(pa.array(ids, self.ids.type))
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_plain, stable=True))
        )

    def _by_piece(self, texts: pa.Array) -> pa.ListArray:
        segments, text_offsets = split_at_word_boundaries(texts)
        encoded = segments.dictionary_encode()
        # Look up the cached segments in the batch, because the batch's hash table is the smaller one to build.
        batch_indices = pc.fill_null(
            pc.index_in(self.pieces, encoded.dictionary), -1
        ).to_numpy()
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.pieces) + np.arange(len(uncached))
        cached_ids = pa.concat_arrays([self.ids, self._new_pieces(uncached)])
        self.pieces, self.ids = pa.concat_arrays([self.pieces, uncached]), cached_ids
        if self.pieces.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        segment_ids = cached_ids.take(cache_indices).take(encoded.indices)
        return pa.ListArray.from_arrays(
            segment_ids.offsets.take(text_offsets), segment_ids.values
        )


def tokenize(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    text: str = "text",
    specials_as_text: bool = False,
) -> DataFrame:
    """Replace the text column with its ``token_ids``, ending in ``eos_id``. Null is treated as empty text.

    Also adds ``n_tokens``, and ``ids_before``: the number of tokens in the partition's preceding rows.
    The tokenizer file is read on the driver and broadcast, so executors need no copy.

    Args:
        specials_as_text: Encode special token strings as ordinary text instead of as special tokens.
    """
    if Path(tokenizer_path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_path} is too large to be a tokenizer")
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    added = StructType.fromDDL(
        "token_ids array<int>, n_tokens bigint, ids_before bigint"
    )
    passthrough = documents.drop(text, *added.names).schema

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        state, n_emitted = broadcast.value, 0
        for batch in batches:
            if "encoder" not in state:
                os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
                state["encoder"] = CachingEncoder(state["definition"], specials_as_text)
            *other_cols, texts = batch.columns
            for chunk in iter_text_slices(texts, _SLICE_BYTES):
                ids = state["encoder"].encode(chunk)
                ids_with_eos = np.insert(
                    ids.values.to_numpy(), ids.offsets.to_numpy()[1:], eos_id
                )
                offsets = ids.offsets.to_numpy() + np.arange(len(chunk) + 1)
                results = [
                    pa.ListArray.from_arrays(offsets, ids_with_eos),
                    np.diff(offsets),
                    n_emitted + offsets[:-1],
                ]
                yield pa.record_batch(
                    [*(col[: len(chunk)] for col in other_cols), *results],
                    passthrough.names + added.names,
                )
                other_cols, n_emitted = [
                    col[len(chunk) :] for col in other_cols
                ], n_emitted + len(ids_with_eos)

    columns = [*map(quote, passthrough.names), F.col(quote(text)).cast("string")]
    return map_in_arrow_by_position(
        documents.select(*columns), encode_partition, StructType([*passthrough, *added])
    )


def ids_crc32(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of an array of token ids serialized as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in bounds], pa.int64()
        )

    return arrow_udf(compute_checksums, "bigint")(token_ids)
