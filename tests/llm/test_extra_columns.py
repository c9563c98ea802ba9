"""Test that every operator preserves extra columns, even if their names collide with its temporary columns."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from curarium.functions.sql import quote
from curarium.llm.decontamination import decontaminate
from curarium.llm.fingerprints import fingerprint_documents
from curarium.llm.html_extraction import extract_main_text
from curarium.llm.language_id import LanguageModel, identify_languages
from curarium.llm.near_duplicates import drop_near_duplicates
from curarium.llm.packing import pack_pieces
from curarium.llm.personal_data import redact_personal_data, train_span_model
from curarium.llm.queries import STORE_TOKENIZER
from curarium.llm.tokens import tokenize, get_tokenizer_path
from curarium.runtime.session import create_literal_dataframe
from tests.support import to_multiset, rows, table

EXTRA_COLUMN_NAMES = [
    *"_batch_result _candidate_spans _document_id _IS_KEPT _page_host _personal_spans _piece_row".split(),
    *"_right_0 _right_1 _salt _salt_ _secrets _text_digest _text_hash _unmasked_hash _winning_paths".split(),
    *"count digest end first host id key kind owner payload row start value verdict whole".split(),
    "a.b",
    "with `quotes` and spaces",
]
# The password is a dummy test value.
TEXTS = ["the same text", "the same text", "password=q7ZK2m9T", "an exam question"]
LABELLED_SCHEMA = "text string, spans array<struct<start: int, end: int, kind: string>>"
OPERATORS = {
    "html_extraction": (
        lambda docs: extract_main_text(docs, html="text", url="source"),
        [0, 1, 2, 3],
    ),
    "language_id": (
        lambda docs: identify_languages(docs, LanguageModel((), None, 128)),
        [0, 1, 2, 3],
    ),
    "near_duplicates": (drop_near_duplicates, [0, 2, 3]),
    "decontamination": (
        lambda docs: decontaminate(
            docs, table(docs.sparkSession, "item_id, text", ("q", "exam question"))
        ),
        [0, 1, 2],
    ),
    "secret_scan": (
        lambda docs: corpus_pipeline.mask_live_secrets(docs.sparkSession, docs, []),
        [0, 1, 2, 3],
    ),
    "packing": (
        lambda docs: pack_pieces(
            docs.selectExpr("*", "0 AS piece", "n_chars AS length")
        ),
        [0, 1, 2, 3],
    ),
    "personal_data": (
        lambda docs: redact_personal_data(
            docs,
            train_span_model(
                create_literal_dataframe(docs.sparkSession, [], LABELLED_SCHEMA)
            ),
        ),
        [0, 1, 2, 3],
    ),
    "tokens": (
        lambda docs: tokenize(docs, get_tokenizer_path(STORE_TOKENIZER), 2),
        [0, 1, 2, 3],
    ),
    "fingerprints": (fingerprint_documents, [0, 1, 2, 3]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_column_names_and_values(unbroadcast, name):
    operator, expected_ids = OPERATORS[name]
    records = [
        (doc_id, text, "http://site.example/", len(text))
        for doc_id, text in enumerate(TEXTS)
    ]
    documents = table(
        unbroadcast, "doc_id bigint, text, source, n_chars bigint", *records
    )
    result_df = operator(
        documents.select(
            "*", *(lit(column).alias(column) for column in EXTRA_COLUMN_NAMES)
        )
    )
    assert [
        column
        for column in result_df.columns
        if column in EXTRA_COLUMN_NAMES or column.startswith("_")
    ] == EXTRA_COLUMN_NAMES
    assert rows(
        result_df.select("doc_id", *map(quote, EXTRA_COLUMN_NAMES))
    ) == to_multiset(*[(doc_id, *EXTRA_COLUMN_NAMES) for doc_id in expected_ids])
