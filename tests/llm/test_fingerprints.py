import re
from collections import defaultdict
from itertools import pairwise, product
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from curarium.llm.fingerprints import (
    CHARACTER_PATTERN,
    SyncmerConfig,
    align_pairs,
    fingerprint_documents,
    decode_fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import PYTHON_NODE_PATTERN, make_corpus, random_words
from tests.support import to_multiset, get_physical_plan, rows, table


def closed_syncmers(tokens, k, s):
    def hash_values(values):
        state = 42
        for value in values:
            state = xxhash.xxh64_intdigest(value, state)
        return state.to_bytes(8, "little")

    padded = (
        [bytes(8)] * (k - 1)
        + [hash_values([token.encode()]) for token in tokens]
        + [bytes(8)] * (k - 1)
    )
    anchors = []
    for start in range(len(padded) - k + 1 if tokens else 0):
        kmer = padded[start : start + k]
        smer_hashes = [
            int.from_bytes(hash_values(kmer[n : n + s]), "little", signed=True)
            for n in range(k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            kmer_hash = hash_values(
                hash_values(kmer[n : n + s]) for n in (*range(0, k - s, s), k - s)
            )
            anchors.append((start - k + 1, int.from_bytes(kmer_hash, "little") >> 32))
    return anchors


@pytest.mark.parametrize(
    ("syncmers", "cut"),
    [(SyncmerConfig(), str.split), (SyncmerConfig(12, 5, CHARACTER_PATTERN), list)],
)
def test_anchors_match_reference_closed_syncmers(spark, syncmers, cut):
    rng = Random(1)
    texts = [
        None,
        "",
        " ",
        "one",
        "tie " * 40,
        "é \U0001f9ec\n",
        *[" ".join(random_words(rng, n)) for n in (2, 7, 8, 9, 3000)],
    ]
    fingerprinted_df = fingerprint_documents(
        make_corpus(spark, texts).repartition(1), syncmers
    )
    for row in fingerprinted_df.withColumn(
        "read_back", decode_fingerprint(col("fingerprint"))
    ).collect():
        expected = closed_syncmers(cut(row.text or ""), syncmers.k, syncmers.s)
        assert list(map(tuple, row.anchors)) == expected
        assert row.read_back == [value for _, value in expected]
        assert all(
            b.position - a.position <= syncmers.k - syncmers.s
            for a, b in pairwise(row.anchors)
        )
    assert not re.search(PYTHON_NODE_PATTERN, get_physical_plan(fingerprinted_df))


def test_similarity_approximates_fraction_of_shared_text(spark):
    rng = Random(2)
    words = random_words(rng, 90_000)
    other_words = random_words(rng, 90_000)
    cjk_chars = [chr(rng.randrange(0x4E00, 0x9000)) for _ in range(4000)]
    pairs = [
        (words, words, 1),
        (words, words[:60_000] + other_words[:30_000], 0.5),
        (words, other_words, 0),
        ([], [], 1),
        ([], ["a"], 0),
    ]
    cases = [
        (" ".join(a), " ".join(b), float(expected)) for a, b, expected in pairs
    ] + [("".join(cjk_chars[:3000]), "".join(cjk_chars[1000:]), 0.5)]
    hashes = [SyncmerConfig().anchors(col(name))["hash"] for name in "ab"]
    for expected, actual in (
        table(spark, "a, b, share double", *cases)
        .select("share", fingerprint_similarity(*hashes))
        .collect()
    ):
        assert actual == pytest.approx(expected, abs=0.03)


def test_locates_moved_passage_in_both_documents(spark):
    rng = Random(3)
    passage = random_words(rng, 100)
    texts = [
        " ".join(random_words(rng, prefix_length) + passage + random_words(rng, 50))
        for prefix_length in (20, 333)
    ]
    anchors = [SyncmerConfig().anchors(lit(text)) for text in texts]
    pair_df = (
        spark.range(1)
        .select(lit(1), lit(2), *anchors)
        .toDF("left_id", "right_id", "left_anchors", "right_anchors")
    )
    (match,) = align_pairs(pair_df).collect()
    assert match.right_start - match.left_start == 313
    assert (
        20 <= match.left_start <= 25 and 115 <= match.left_start + match.n_words <= 120
    )


def make_anchored_pairs(spark, *pairs):
    texts_df = table(
        spark,
        "id int, a, b",
        *[(n, *map(" ".join, pair)) for n, pair in enumerate(pairs)],
    )
    anchors = [SyncmerConfig().anchors(col(name)) for name in "ab"]
    return texts_df.select("id", "id", *anchors).toDF(
        "left_id", "right_id", "left_anchors", "right_anchors"
    )


def test_aligns_all_occurrences_of_repeated_passage(spark):
    rng = Random(4)
    passage = random_words(rng, 60)

    def repeat_passage(times):
        return [
            word
            for _ in range(times)
            for word in random_words(rng, rng.randrange(20, 90)) + passage
        ]

    texts = [
        (repeat_passage(a), repeat_passage(b)) for a, b in [(1, 2), (2, 1), (3, 3)]
    ]
    texts += [
        (
            passage * 3 + ["x"] * 40 + passage,
            ["x"] * 25 + passage[:30] * 4 + passage * 2,
        ),
        ([], passage),
    ]
    pairs_df = make_anchored_pairs(spark, *texts)
    positions_by_offset = defaultdict(list)
    for pair in pairs_df.collect():
        for left, right in product(pair.left_anchors, pair.right_anchors):
            if left.hash == right.hash:
                positions_by_offset[
                    pair.left_id, right.position - left.position
                ].append(left.position)
    matches = [
        (
            n,
            n,
            positions[0],
            positions[0] + offset,
            positions[-1] - positions[0] + 8,
            len(positions),
        )
        for (n, offset), positions in positions_by_offset.items()
    ]
    assert rows(align_pairs(pairs_df)) == to_multiset(
        *[match for match in matches if match[-1] >= 2]
    )


def test_aligns_repeated_word_at_every_offset_in_linear_time(spark):
    n_kmers = 100_000
    words = ["x"] * (n_kmers + 7)
    assert (
        align_pairs(make_anchored_pairs(spark, (words, words)), min_anchors=1).count()
        == 2 * n_kmers - 1
    )


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    fingerprinted_df = fingerprint_documents(
        table(spark, "text, anchors, fingerprint", *[("a b", "x", "y")] * 2)
    )
    assert rows(
        fingerprinted_df.groupBy("fingerprint")
        .count()
        .selectExpr("length(fingerprint) >= 8", "count")
    ) == to_multiset((True, 2))
    assert fingerprint_documents(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="less than k"):
        SyncmerConfig(3, 3)


def test_similarity_handles_anchors_repeated_after_common_prefix(spark):
    cases = [
        ([1, 2, 1, 3], [1, 2, 3, 1], 3 / 5),
        ([5, 1, 2], [5, 2, 1, 5], 2 / 5),
        ([1, 1], [1, 1, 1], 2 / 3),
        ([1, 2, 1], [1, 3], 1 / 4),
        ([1, 2], [1, 2], 1.0),
        ([], [1], 0.0),
    ]
    pairs_df = table(spark, "a array<bigint>, b array<bigint>, share double", *cases)
    similarities_df = pairs_df.select(
        "share",
        fingerprint_similarity(col("a"), col("b")),
        fingerprint_similarity(col("b"), col("a")),
    )
    for expected, a_to_b, b_to_a in similarities_df.collect():
        assert a_to_b == b_to_a == expected
