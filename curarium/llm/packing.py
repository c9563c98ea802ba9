"""Pack documents into fixed-length training sequences, splitting only those that exceed the capacity.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired first by
greedy matching. The smaller pieces are then packed using best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is computed from a histogram of piece lengths,
whose size is bounded by the capacity. The result is the same as packing the pieces one at a time on a
single machine. Spark assigns each piece a row number, which determines its slot in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from curarium.functions.sql import unique_column_name
from curarium.llm.batches import lengths_to_offsets
from curarium.llm.tokens import tokenize
from curarium.runtime.scratch import materialize
from curarium.scaling.ordered import number_rows


class SlotRange(NamedTuple):
    """Slots for pieces of one length across consecutive sequences: ``per_sequence`` in each, starting at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    offset: int
    per_sequence: int = 1


class _GapRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first_sequence: int
    sequences: int


def _pair_large_pieces(
    counts: dict[int, int], capacity: int
) -> tuple[list[SlotRange], list[_GapRange]]:
    """Greedily pair the longest unpaired piece with the longest that still fits. Return the slots and remaining gaps."""
    slots, gaps, next_sequence_id = [], [], 0
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        num_fitting = min(
            bisect_right(lengths, capacity - longest),
            len(lengths) - (counts[longest] == 1),
        )
        packed_lengths = (
            [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
        )
        num_sequences = min(
            counts[length] // packed_lengths.count(length) for length in packed_lengths
        )
        for offset, length in zip((0, longest), packed_lengths, strict=False):
            slots.append(SlotRange(length, next_sequence_id, num_sequences, offset))
            counts[length] -= num_sequences
            if not counts[length]:
                lengths.remove(length)
        gaps.append(
            _GapRange(capacity - sum(packed_lengths), next_sequence_id, num_sequences)
        )
        next_sequence_id += num_sequences
    return slots, sorted(gaps)


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Allocate slots for ``counts[length]`` pieces of each length, sorted by descending length."""
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    slots, gaps = _pair_large_pieces(
        {length: n for length, n in counts.items() if 3 * length > capacity}, capacity
    )
    next_sequence_id = sum(gap.sequences for gap in gaps)
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        remaining = counts[length]
        while remaining:
            if not gaps or gaps[-1].room < length:
                gaps.append(
                    _GapRange(
                        capacity,
                        next_sequence_id,
                        -(-remaining // (capacity // length)),
                    )
                )
                next_sequence_id += gaps[-1].sequences
            free_space, first_sequence, num_available = gaps.pop(
                bisect_left(gaps, (length,))
            )
            # The best-fit gap only shrinks as it fills, so it stays the best fit until no more pieces fit.
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_available, remaining // per_sequence)
            slots.append(
                SlotRange(
                    length,
                    first_sequence,
                    num_used,
                    capacity - free_space,
                    per_sequence,
                )
            )
            remaining -= num_used * per_sequence
            insort(
                gaps,
                _GapRange(free_space - per_sequence * length, first_sequence, num_used),
            )
            if num_used < num_available:
                insort(
                    gaps,
                    _GapRange(
                        free_space, first_sequence + num_used, num_available - num_used
                    ),
                )
    return sorted(slots, key=lambda slot_range: -slot_range.length)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` into ``(doc_id, piece, start, length, token_ids)``, at most ``capacity`` tokens each.

    Every row, including duplicates and null ids, is a document and ends in ``eos_token_id``, so a null or
    empty text gives one single-token piece. Only a document's last piece can be shorter than ``capacity``.
    Other columns are ignored, and empty input gives empty output. A very long text is encoded in one pass,
    using about 20 times its size in memory.
    """
    tokenized = tokenize(
        documents.select("doc_id", "text"), tokenizer_path, eos_token_id
    )
    starts = sequence(lit(0), size("token_ids") - 1, lit(capacity))
    chunks = transform(starts, lambda start: F.slice("token_ids", start + 1, capacity))
    return tokenized.select(
        "doc_id", posexplode(chunks).alias("piece", "token_ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity:d}L AS start",
        "CAST(size(token_ids) AS bigint) AS length",
        "token_ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add a zero-based ``sequence_id`` and the ``offset`` in that sequence to rows of ``(doc_id, piece, length)``.

    Sequences are filled contiguously from offset 0. Pieces of equal length are assigned in order of id
    and piece, so the result does not depend on partitioning. Duplicate rows each get their own slot.
    Other columns pass through, but existing columns with the output names are overwritten.
    """
    row_id_col = unique_column_name("_piece_row", pieces.columns)
    with_row_ids = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    slots = plan_slots(
        dict(with_row_ids.groupBy("length").count().take(capacity + 1)), capacity
    )
    length, first_sequence, num_sequences, offset, per_sequence = (
        np.array(slots, np.int64).reshape(-1, 5).T
    )
    range_starts = lengths_to_offsets(num_sequences * per_sequence) + 1

    def lookup_slots(row_numbers: pa.Array) -> pa.Array:
        range_idx = np.searchsorted(range_starts, row_numbers, "right") - 1
        sequence_idx, slot_idx = np.divmod(
            row_numbers.to_numpy() - range_starts[range_idx], per_sequence[range_idx]
        )
        arrays = [
            first_sequence[range_idx] + sequence_idx,
            offset[range_idx] + slot_idx * length[range_idx],
        ]
        return pa.StructArray.from_arrays(arrays, ["sequence_id", "offset"])

    sort_keys = with_row_ids.select(row_id_col, "length", "doc_id", "piece")
    numbered = number_rows(
        sort_keys, [desc("length"), "doc_id", "piece", row_id_col], "number"
    )
    assignments = numbered.select(
        row_id_col,
        arrow_udf(lookup_slots, "sequence_id bigint, offset bigint")("number").alias(
            "place"
        ),
    )
    return with_row_ids.join(
        assignments.select(row_id_col, "place.*"), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``token_ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.token_ids) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
