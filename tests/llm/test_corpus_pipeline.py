from random import Random

import pytest

import corpus_pipeline
from curarium.llm.queries import PACKING_TOKENIZER
from curarium.runtime.scratch import materialize
from tests.llm import brute_force
from tests.support import to_multiset, read_rows, rows, table

DOCUMENT_SCHEMA = "doc_id bigint, text, lang, source, n_chars bigint"


def test_each_stage_only_affects_its_injected_rows(spark, sample_dir, sample_texts):
    benchmark_items = [
        tuple(item.values()) for item in read_rows(sample_dir, "benchmark")
    ]
    deduplicated_ids = {
        doc_id
        for doc_id, *_, is_kept in brute_force.near_duplicates(sample_texts, 5)
        if is_kept
    }
    contaminated_ids = {
        doc_id
        for doc_id, _, n_hit, _ in brute_force.benchmark_overlap(
            sample_texts, benchmark_items
        )
        if n_hit
    }
    clean_docs = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_rows(sample_dir, "documents")
        if row["doc_id"] in deduplicated_ids - contaminated_ids
        and row["n_chars"] > 1500
        and not brute_force.find_secrets(row["text"])
    ]
    (_, contamination_base_text, _), (_, secret_base_text, _) = (
        clean_docs.pop(),
        clean_docs.pop(),
    )
    clean_docs.append(
        (1000, " ".join(Random(1).choices(clean_docs[0][1].split(), k=150_000)), None)
    )
    # The password is a dummy test value.
    injected_by_stage = {
        "language_id": [
            (1001, None, "en"),
            (1002, "", None),
            (1003, "12 345 !!", "en"),
        ],
        "near_dedup": [
            (1004, f"{clean_docs[0][1]} more", None),
            (1005, clean_docs[1][1], None),
            clean_docs[2],
        ],
        "decontamination": [
            (1006, f"{contamination_base_text}\n{benchmark_items[0][1].upper()}", None)
        ],
        "secret_scan": [(None, f"{secret_base_text} password=q7ZK2m9T", None)],
    }

    def add_metadata(documents):
        return [
            (*row, None, None if row[1] is None else len(row[1]), "x", "y")
            for row in documents
        ]

    expected = to_multiset(
        *add_metadata(
            [
                *clean_docs,
                *(row for cases in injected_by_stage.values() for row in cases),
            ]
        )
    )
    docs = table(spark, f"{DOCUMENT_SCHEMA}, score, kept", *expected.elements())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        expected -= to_multiset(*add_metadata(injected_by_stage[name]))
        if name == "secret_scan":
            expected += to_multiset(
                *add_metadata([(None, f"{secret_base_text} password=<SECRET>", None)])
            )
        assert (docs.dtypes, rows(docs)) == (input_dtypes, expected), name

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    token_counts = [
        (row[0], len(brute_force.token_ids(row[1], PACKING_TOKENIZER, 0)))
        for row in expected
    ]
    assert rows(chunks.groupBy("doc_id").sum("length")) == to_multiset(*token_counts)


@pytest.mark.parametrize(
    ("documents", "packed"),
    [([], []), ([(None,) * 5, (7, "unlabelled", None, None, None)], [(7,)])],
)
def test_pipeline_handles_empty_and_minimal_input(
    spark, sample_dir, tmp_path, documents, packed
):
    table(spark, DOCUMENT_SCHEMA, *documents).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(
        corpus_pipeline.run(spark, [tmp_path, sample_dir]), "doc_id"
    ) == to_multiset(*packed)
