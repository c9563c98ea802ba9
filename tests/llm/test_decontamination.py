import numpy as np
import pyarrow as pa
import pytest

from curarium.llm import decontamination
from curarium.llm.decontamination import decontaminate, find_contamination
from curarium.llm.queries import benchmark_overlap
from curarium.llm.words import run_hashes
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_texts
from tests.support import to_multiset, get_physical_plan, read_rows, rows, table

ITEM_SCHEMA = "item_id bigint, text"
FRAGMENTS = ["a ", "A,", "b\n", "é_", "É ", "7-", "\u00a0 "]


def report(contamination_df):
    return sorted(
        map(
            tuple,
            contamination_df.select("doc_id", "n_words", "n_hit", "item_ids").collect(),
        )
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 200])
def test_hits_match_brute_force_regardless_of_benchmark_chunking(
    either, max_broadcast_bytes
):
    texts = [*random_texts(FRAGMENTS, 300, 25), *EDGE_CASE_TEXTS, "a b " * 100_000]
    items = [
        *enumerate(random_texts(FRAGMENTS, 25, 12, seed=2)),
        (3, "ONE"),
        (30, None),
        (31, " ?! "),
        (100, "b a b a"),
    ]
    result_df = find_contamination(
        make_corpus(either, texts),
        table(either, ITEM_SCHEMA, *items),
        4,
        max_broadcast_bytes,
    )
    assert report(result_df) == brute_force.benchmark_overlap(
        dict(enumerate(texts)), items, 4
    )
    assert ("Exchange" in get_physical_plan(result_df)) == (max_broadcast_bytes == 200)


def test_broadcasts_one_benchmark_chunk_at_a_time(spark, monkeypatch):
    broadcasts = []
    live_broadcast_counts = []
    original_with_hits = decontamination._with_hits

    def spy_with_hits(documents, index):
        broadcasts.append(index)
        live_broadcast_counts.append(
            sum(broadcast._jbroadcast.isValid() for broadcast in broadcasts)
        )
        return original_with_hits(documents, index)

    monkeypatch.setattr(decontamination, "_with_hits", spy_with_hits)
    benchmark = table(
        spark, ITEM_SCHEMA, (1, "first item"), (2, "second item"), (3, "third item")
    )
    result_df = find_contamination(
        make_corpus(spark, ["first item, third item", "a second item", "clean"]),
        benchmark,
        10,
        12,
    )
    assert report(result_df) == [(0, 4, 4, ["1", "3"]), (1, 3, 2, ["2"]), (2, 1, 0, [])]
    assert live_broadcast_counts == [1, 1, 1]


def test_hash_collisions_cause_no_false_positives_or_negatives(monkeypatch):
    monkeypatch.setattr(
        decontamination, "run_hashes", lambda *args: run_hashes(*args) % np.uint64(2)
    )
    index = decontamination._build_benchmark_index(
        [("1", "a b c d"), ("2", "c d e"), ("3", "a b")], 2
    )
    *_, item_ids = decontamination._scan(
        pa.array(["b a e d", "x c d", "a", "b", "d e a b"]), index
    )
    assert item_ids.to_pylist() == [[], ["1", "2"], [], [], ["1", "2", "3"]]


def test_drops_documents_or_removes_contaminated_passages(spark):
    benchmark = table(spark, ITEM_SCHEMA, (None, "What is the answer?"))
    texts = [
        "\U0001f9ec Né: WHAT is\nthe answer! Much more follows here.",
        "what is the answer",
        "What is the",
        None,
        "",
    ]
    documents = table(
        spark,
        "doc_id bigint, text, n_hit, row",
        *[(None, text, "x", "y") for text in texts],
    )
    assert rows(decontaminate(documents, benchmark)) == to_multiset(
        *[(None, text, "x", "y") for text in texts[2:]]
    )
    trimmed_df = decontaminate(documents, benchmark, max_hit_share=0.5)
    assert rows(trimmed_df, "text") == to_multiset(
        ("\U0001f9ec Né: \n! Much more follows here.",),
        *[(text,) for text in texts[2:]],
    )
    assert rows(decontaminate(documents, table(spark, ITEM_SCHEMA))) == rows(documents)
    assert decontaminate(make_corpus(spark, []), benchmark).isEmpty()


def test_handles_duplicate_documents_and_benchmark_items_consistently(spark):
    documents = table(
        spark, "doc_id bigint, text", *[(1, "a leaked item"), (2, "clean")] * 2
    )
    benchmark = table(spark, ITEM_SCHEMA, *[(1, "leaked item")] * 2)
    assert rows(decontaminate(documents, benchmark)) == to_multiset(
        (2, "clean"), (2, "clean")
    )


def test_sample_overlap_matches_brute_force(spark, sample_dir, sample_texts):
    items = [tuple(item.values()) for item in read_rows(sample_dir, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force.benchmark_overlap(
            sample_texts, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert rows(benchmark_overlap(spark, sample_dir)) == to_multiset(*expected)
