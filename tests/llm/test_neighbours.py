import re
from bisect import bisect_left
from collections import defaultdict, deque
from random import Random

import pytest
from pyspark.sql.functions import col

from curarium.llm.fingerprints import fingerprint_documents, fingerprint_similarity
from curarium.llm.neighbours import compare_with_next, compare_with_revision
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PYTHON_NODE_PATTERN,
    make_corpus,
    random_words,
)
from tests.support import to_multiset, get_physical_plan, table


def aligned_fraction(left_hashes, right_hashes):
    """Compute similarity from the longest increasing subsequence of matched positions, using patience sorting."""
    positions_by_hash, tails = defaultdict(deque), []
    for position, value in enumerate(right_hashes):
        positions_by_hash[value].append(position)
    for position in (
        positions_by_hash[value].popleft()
        for value in left_hashes
        if positions_by_hash[value]
    ):
        index = bisect_left(tails, position)
        tails[index : index + 1] = [position]
    return (
        len(tails) / (len(left_hashes) + len(right_hashes) - len(tails))
        if left_hashes or right_hashes
        else 1.0
    )


def test_similarity_matches_longest_increasing_subsequence_reference(spark):
    rng, pairs = Random(1), []
    for _ in range(600):
        hash_pool = [
            0,
            2**32 - 1,
            *(rng.randrange(2**32) for _ in range(rng.choice([0, 5, 200]))),
            1,
            2,
        ]
        hashes = rng.choices(hash_pool, k=rng.randrange(60))
        passages = [
            hashes[start : start + rng.randrange(9)] + rng.choices(hash_pool)
            for start in range(0, 60, 6)
        ]
        pairs.append(
            (
                hashes,
                [
                    value
                    for passage in rng.sample(passages, rng.randrange(11))
                    for value in passage
                ],
            )
        )
    pairs.append(([7] * 100_000, [7, 8] * 40_000))
    similarities_df = table(spark, "a array<bigint>, b array<bigint>", *pairs).select(
        fingerprint_similarity(col("a"), col("b"))
    )
    assert [value for (value,) in similarities_df.collect()] == pytest.approx(
        [aligned_fraction(*pair) for pair in pairs]
    )


def test_similarity_is_high_after_insertion_and_low_for_reversed_passages(spark):
    rng = Random(2)
    passages = [" ".join(random_words(rng, 100)) for _ in range(10)]
    revisions = [[*passages[:5], "a new sentence", *passages[5:]], passages[::-1]]
    documents = table(
        spark,
        "text, draft",
        *[(" ".join(passages), " ".join(revision)) for revision in revisions],
    )
    insertion_row, reversed_row = compare_with_revision(
        fingerprint_documents(documents), "draft"
    ).collect()
    assert insertion_row.near_draft > 0.95
    assert reversed_row.near_draft < 0.1


@pytest.mark.parametrize(
    "ids", [[5], [None, None], [None, None, 3, 3, 3, 3, 299, 299, *range(4, 300)]]
)
def test_comparisons_handle_duplicate_and_null_ids_edge_case_texts_and_column_collisions(
    spark, ids
):
    rng = Random(len(ids))
    passages = [" ".join(random_words(rng, 30)) for _ in range(8)]
    texts = [
        " ".join(rng.choices(passages, k=rng.randrange(1, 9))) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    records = [
        (doc_id, rng.choice(texts), rng.choice(texts), "x", "y") for doc_id in ids
    ]
    records += records[1:4]
    documents = table(spark, "doc_id bigint, text, draft, _slice, near_next", *records)
    compared_df = compare_with_revision(compare_with_next(documents), "draft")
    assert not re.search(
        f"{PYTHON_NODE_PATTERN}|SinglePartition", get_physical_plan(compared_df)
    )

    result_rows = compared_df.collect()
    hashes_by_text = {
        row.text or "": [anchor.hash for anchor in row.anchors] for row in result_rows
    }
    sorted_rows = sorted(
        ((row[0], row[1] or "") for row in records),
        key=lambda row: (-(row[0] or 0), row[1]),
    )
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(
            sorted_rows, sorted_rows[1:] + sorted_rows[:1], strict=True
        )
    ]
    assert to_multiset(
        *[(row.doc_id, row.text or "", row.next_text) for row in result_rows]
    ) == to_multiset(*expected)
    for row in result_rows:
        row_hashes = hashes_by_text[row.text or ""]
        assert row.near_next == pytest.approx(
            aligned_fraction(row_hashes, hashes_by_text[row.next_text])
        )
        assert row.near_draft == pytest.approx(
            aligned_fraction(row_hashes, [anchor.hash for anchor in row.draft_anchors])
        )
        assert row["_slice"] == "x"


def test_handles_empty_input(spark):
    assert compare_with_next(make_corpus(spark, [])).isEmpty()
