from itertools import product
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from curarium.llm import hyperminhash, near_duplicates, tiles
from curarium.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from curarium.llm.parities import ParityBitmap, build_parity_bitmap
from curarium.llm.queries import near_duplicate_groups
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_words
from tests.support import to_multiset, rows, table


def make_overlapping_sets(rng, union_size, intersection_size):
    hashes = rng.integers(0, 2**64, union_size, np.uint64)
    n_exclusive = (union_size - intersection_size) // 2
    return [
        np.sort(hashes[: intersection_size + n_exclusive]),
        np.sort(
            np.delete(
                hashes, np.arange(intersection_size, intersection_size + n_exclusive)
            )
        ),
    ]


@pytest.mark.parametrize("union", [20, 300, 50_000])
def test_jaccard_estimate_is_unbiased(union):
    rng, estimates = np.random.default_rng(union), []
    for _ in range(40):
        left, right = make_overlapping_sets(rng, union, union // 2)
        registers = hyperminhash.compute_sketches([left, right])
        estimates.append(
            hyperminhash.estimate_jaccard(
                registers[0], len(left), registers[1:], np.array([len(right)])
            )[0]
        )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)


def test_disjoint_sets_collide_at_expected_rate():
    rng = np.random.default_rng(3)
    registers = hyperminhash.compute_sketches(
        [np.sort(rng.integers(0, 2**64, 2000, np.uint64)) for _ in range(300)]
    )
    collisions = np.concatenate(
        [(registers[:n] == registers[n]).sum(axis=1) for n in range(300)]
    )
    assert collisions.mean() == pytest.approx(
        hyperminhash.expected_collisions(2000, np.array([2000]))[0], rel=0.1
    )


@pytest.mark.parametrize("union", [5, 10, 40, 150, 2000])
def test_lsh_bands_and_estimates_have_no_false_negatives_at_threshold(union):
    rng = np.random.default_rng(union)
    config = SimilarityConfig()
    hash_sets = [
        hashes
        for _ in range(1500)
        for hashes in make_overlapping_sets(rng, union, union * 4 // 5)
    ]
    registers = hyperminhash.compute_sketches(hash_sets)
    band_keys = hyperminhash.band_keys(
        registers, hyperminhash.choose_band_width(0.8, config.miss_rate)
    )
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    members = [
        tiles.TileMember(
            n, n, near_duplicates.SketchedDocument(len(hashes), registers[n], hashes)
        )
        for n, hashes in enumerate(hash_sets)
    ]
    assert all(
        list(config.confirmed([left], [right]))
        for left, right in zip(members[::2], members[1::2], strict=True)
    )


def test_parity_bitmaps_give_tight_lower_bound_on_symmetric_difference():
    rng, ratios = np.random.default_rng(6), []
    for size in range(20, 1200, 7):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        left, right = (
            ParityBitmap.of(build_parity_bitmap(subset))
            for subset in (hashes[size // 20 :], hashes[: -(size // 5)])
        )
        ratios.append(left.least_difference(right) / (size // 20 + size // 5))
    assert max(ratios) <= 1
    assert np.mean(ratios) > 0.9


def test_small_tiles_compare_each_cross_side_pair_per_key_exactly_once(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "TILE_BYTES", 5 * tiles.ROW_BYTES)
    members = [(1, n, n >= 40, 0) for n in range(70)] + [
        (2, 0, False, 0),
        (2, 1, True, 0),
        (3, 2, True, 0),
    ]
    compared_pairs = tiles.compare_in_tiles(
        table(spark, "key bigint, id bigint, is_guest boolean, tag bigint", *members),
        table(spark, "id bigint, payload", *[(n, "text") for n in range(70)]),
        lambda payloads: payloads.to_pylist(),
        lambda left_members, right_members: [
            (left.id, right.id, len(left_members) + len(right_members))
            for left in left_members
            for right in right_members
        ],
        ["host", "guest", "seats"],
    ).toArrow()
    assert rows(compared_pairs, "host", "guest") == to_multiset(
        (0, 1), *product(range(40), range(40, 70))
    )
    assert max(compared_pairs["seats"].to_pylist()) < 25


def test_duplicate_groups_match_brute_force(either, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_BYTES", 30 * tiles.ROW_BYTES)
    rng = Random(7)

    def replace_random_words(original, n_edits):
        replacements = dict(
            zip(
                rng.sample(range(len(original)), n_edits),
                random_words(rng, n_edits),
                strict=True,
            )
        )
        return [
            replacements.get(position, word) for position, word in enumerate(original)
        ]

    base = random_words(rng, 100)
    chain = [random_words(rng, 60)]
    boilerplate = random_words(rng, 30)
    for _ in range(40):
        chain.append(replace_random_words(chain[-1], 2))
    word_lists = [
        *[replace_random_words(base, rng.randrange(12)) for _ in range(250)],
        *chain,
        *[base] * 60,
        random_words(rng, 60_000),
    ]
    word_lists += [
        word_lists[-1][500:],
        *[boilerplate + random_words(rng, rng.randrange(12)) for _ in range(80)],
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e",
        "A  b\tc\nd e f",
        "é",
        "É",
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_corpus(either, texts), SimilarityConfig(shingle_words=2)
    )
    assert rows(result_df) == to_multiset(
        *brute_force.near_duplicates(dict(enumerate(texts)), 2)
    )


def test_large_duplicate_group_needs_few_comparisons_per_document(spark, monkeypatch):
    compare_spy = Mock(wraps=tiles.compare_in_tiles)
    monkeypatch.setattr(near_duplicates, "compare_in_tiles", compare_spy)
    base = " ".join(random_words(Random(1), 150))
    records = [
        (doc_id, f"{base} visitor {doc_id}") for doc_id in [*range(3000), *[0] * 1500]
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, "doc_id bigint, text", *records)
    )
    assert rows(deduplicated_df, "doc_id") == to_multiset((0,))
    assert sum(call.args[0].count() for call in compare_spy.call_args_list) < 5 * 3000
    assert all(call.args[1].count() == 3000 for call in compare_spy.call_args_list)


def test_comparisons_scale_linearly_for_pages_sharing_only_a_template(
    spark, monkeypatch
):
    rng, member_counts = Random(5), {}
    template = random_words(rng, 170)
    for n_pages in (1000, 2000, 4000):
        compare_spy = Mock(wraps=tiles.compare_in_tiles)
        monkeypatch.setattr(near_duplicates, "compare_in_tiles", compare_spy)
        pages = [" ".join(template + random_words(rng, 30)) for _ in range(n_pages)]
        result_df = find_near_duplicates(
            make_corpus(spark, [*pages, f"{pages[7]} revised"]),
            SimilarityConfig(shingle_words=2),
        )
        assert rows(
            result_df.filter("NOT kept"), "doc_id", "component_id"
        ) == to_multiset((n_pages, 7))
        member_counts[n_pages] = [
            call.args[0].count() for call in compare_spy.call_args_list
        ]
    for n_pages, (
        centre_pass_rows,
        sketch_pass_rows,
        verification_pass_rows,
    ) in member_counts.items():
        assert centre_pass_rows < 15 * n_pages
        assert sketch_pass_rows + verification_pass_rows < 20


def test_oversized_buckets_match_brute_force_across_sizes_and_overlaps(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CROWD", 0)
    monkeypatch.setattr(
        SimilarityConfig, "confirmed", lambda self, left_members, right_members: ()
    )
    rng = Random(11)
    template = random_words(rng, 80)
    passages = [random_words(rng, rng.randrange(2, 14)) for _ in range(150)]
    texts = [
        " ".join(
            [
                *template[rng.randrange(12) :],
                *(word for passage in rng.sample(passages, k) for word in passage),
            ]
        )
        for k in rng.choices([1, 2, 3, 4], [1, 6, 20, 10], k=500)
    ]
    expected = list(brute_force.near_duplicates(dict(enumerate(texts)), 2))
    assert 50 < sum(is_kept for *_, is_kept in expected) < 480
    assert rows(
        find_near_duplicates(
            make_corpus(spark, texts), SimilarityConfig(shingle_words=2)
        )
    ) == to_multiset(*expected)


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    edge_case_rows = [
        (None, "same"),
        (None, "same"),
        (3, "same"),
        (3, "same"),
        (4, "same"),
        (4, "other"),
        (5, "other"),
        (6, None),
        (7, ""),
    ]
    documents = table(
        spark,
        "doc_id bigint, text, id, kept",
        *[(*row, "x", "y") for row in edge_case_rows],
    )
    assert rows(drop_near_duplicates(documents)) == to_multiset(
        *[(*edge_case_rows[n], "x", "y") for n in (0, 1, 2, 7, 8)]
    )
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_sample_duplicate_groups_match_brute_force(spark, sample_dir, sample_texts):
    assert rows(near_duplicate_groups(spark, sample_dir)) == to_multiset(
        *brute_force.near_duplicates(sample_texts, 2)
    )
