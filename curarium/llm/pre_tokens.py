"""Pre-tokenization: split texts at boundaries no token can cross, so token counts can be summed over pre-tokens."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from curarium.llm.batches import to_binary_array, to_byte_buffer
from curarium.llm.tokens import (
    MAX_TOKENIZER_BYTES,
    CachingEncoder,
    split_at_word_boundaries,
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Protobuf merges concatenated messages, so appending these bytes overrides a model's normalizer_spec:
# no character map, no dummy prefix and no removal of extra whitespace.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class SentencePiecePreTokenizer:
    """Pre-tokenizer for a ``.model`` file. Splits normalized text between any two characters that no piece spans."""

    def __init__(self, model_proto: bytes) -> None:
        self.whole = SentencePieceProcessor(model_proto=model_proto)
        self.bare = SentencePieceProcessor(model_proto=model_proto + _NO_NORMALIZER)
        self.may_cut = self._cuts_by_byte_pair()

    def _cuts_by_byte_pair(self) -> np.ndarray:
        model = self.whole
        can_split = np.ones((256, 256), bool)
        is_piece = np.zeros(256, bool)
        has_byte_fallback = False
        for piece_id in range(model.get_piece_size()):
            if model.is_byte(piece_id):
                has_byte_fallback = True
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                piece_bytes = np.frombuffer(
                    model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(),
                    np.uint8,
                )
                can_split[piece_bytes[:-1], piece_bytes[1:]] = False
                is_piece[piece_bytes[0]] |= len(piece_bytes) == 1
        # Never split before a UTF-8 continuation byte.
        can_split[:, 0x80:0xC0] = False
        # Without byte fallback, consecutive unknown characters are encoded as a single token.
        return (
            can_split
            if has_byte_fallback
            else can_split & (is_piece | is_piece[:, None])
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts as bytes, and the offset of each text's first pre-token."""
        normalized = [
            self.whole.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, text_offsets = to_byte_buffer(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def count(self, pre_token: bytes) -> int:
        """Return the number of tokens in a pre-token."""
        return len(self.bare.encode(pre_token.decode()))


class HuggingFacePreTokenizer:
    """Pre-tokenizer for a ``.json`` file. Splits into words, or keeps texts whole if tokens can span whitespace."""

    def __init__(self, definition: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encoder = CachingEncoder(definition.decode())

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts as bytes, and the offset of each text's first pre-token."""
        if self.encoder.by_word:
            return split_at_word_boundaries(texts)
        return texts.cast(pa.large_binary()), np.arange(len(texts) + 1)

    def count(self, pre_token: bytes) -> int:
        """Return the number of tokens in a pre-token."""
        return len(
            self.encoder.tokenizer.encode(pre_token.decode(), add_special_tokens=False)
        )


_PRE_TOKENIZERS_BY_SUFFIX = {
    ".model": SentencePiecePreTokenizer,
    ".json": HuggingFacePreTokenizer,
}


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A broadcast tokenizer file and the pre-tokenizer class that loads it."""

    kind: type[SentencePiecePreTokenizer | HuggingFacePreTokenizer]
    shared: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> BroadcastTokenizer:
        """Read and broadcast a SentencePiece or Hugging Face tokenizer file."""
        file = Path(path)
        if (
            file.suffix not in _PRE_TOKENIZERS_BY_SUFFIX
            or file.stat().st_size > MAX_TOKENIZER_BYTES
        ):
            raise ValueError(
                f"{path} is not a tokenizer file ({' or '.join(_PRE_TOKENIZERS_BY_SUFFIX)})"
            )
        return cls(
            _PRE_TOKENIZERS_BY_SUFFIX[file.suffix],
            spark.sparkContext.broadcast({"content": file.read_bytes()}),
        )

    def load(self) -> SentencePiecePreTokenizer | HuggingFacePreTokenizer:
        """Return the pre-tokenizer, cached in the broadcast value so that a worker reuses it across tasks."""
        state = self.shared.value
        if "cutter" not in state:
            state["cutter"] = self.kind(state["content"])
        return state["cutter"]
