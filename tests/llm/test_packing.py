from collections import Counter, defaultdict
from itertools import accumulate, product
from random import Random

import pytest

from curarium.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_slots,
)
from curarium.llm.queries import PACKING_TOKENIZER, packed_pieces
from curarium.llm.tokens import get_tokenizer_path
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support import to_multiset, rows, table

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def check_sequence_lengths(placements):
    """Assert ``(sequence, offset, length)`` placements have no gaps or overlaps and return sorted sequence lengths."""
    sequences = defaultdict(list)
    for sequence, *slot in sorted(placements):
        sequences[sequence].append(slot)
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*slots, strict=True) for slots in sequences.values()):
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    return sorted(sum(length for _, length in slots) for slots in sequences.values())


def test_plan_slots_matches_brute_force_packing():
    rng = Random(1)
    for _ in range(500):
        capacity = rng.choice([1, 3, 12, 30, 64])
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(rng.randint(1, 12))],
            k=rng.randrange(60),
        )
        placements = [
            (
                run.first_sequence + sequence,
                run.offset + slot_index * run.length,
                run.length,
            )
            for run in plan_slots(Counter(lengths), capacity)
            for sequence, slot_index in product(
                range(run.sequences), range(run.per_sequence)
            )
        ]
        assert sorted(length for *_, length in placements) == sorted(lengths)
        assert check_sequence_lengths(placements) == sorted(
            map(sum, brute_force.pack_sequences(lengths, capacity))
        )


def test_plan_stays_small_for_a_trillion_pieces():
    rng = Random(2)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(1, 10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_slots({9: 1}, 8)


def test_packed_sequences_preserve_all_token_ids(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["word " * count for count in (14, 15, 16, 31, 32, 3000)],
        *["tied piece"] * 200,
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_corpus(spark, texts), get_tokenizer_path(PACKING_TOKENIZER), 0, 16
        ),
        16,
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(restored[piece.doc_id]) == 16 * piece.piece
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert restored == {
        n: brute_force.token_ids(text, PACKING_TOKENIZER, 0)
        for n, text in enumerate(texts)
    }
    assert max(map(len, sequences.values())) == 16


def test_handles_repartitioning_null_ids_duplicates_column_collisions_and_empty_input(
    partitioned,
):
    pieces = [(n % 50 or None, 0, n % 5 + 1, "old") for n in range(100)]
    pieces_df = table(partitioned, f"{PIECE_SCHEMA}, offset", *pieces)
    packed_df = pack_pieces(pieces_df, 6)
    assert (
        check_sequence_lengths(
            rows(packed_df, "sequence_id", "offset", "length").elements()
        )
        == [6] * 50
    )
    assert rows(pack_pieces(pieces_df.repartition(3), 6)) == rows(packed_df)
    assert pack_pieces(table(partitioned, PIECE_SCHEMA)).isEmpty()


def test_packed_pieces_match_brute_force_on_sample_data(
    spark, sample_dir, sample_texts
):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = brute_force.token_ids(text, PACKING_TOKENIZER, 0)
        pieces = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        expected += [
            (doc_id, n, 2048 * n, len(piece), brute_force.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    packed = packed_pieces(spark, sample_dir).toArrow()
    assert rows(packed, *packed.column_names[:5]) == to_multiset(*expected)
    expected_sequences = brute_force.pack_sequences(packed["length"].to_pylist(), 2048)
    assert check_sequence_lengths(
        rows(packed, "sequence_id", "offset", "length")
    ) == sorted(map(sum, expected_sequences))
