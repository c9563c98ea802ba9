"""All addresses and numbers in these tests are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from curarium.llm import personal_candidates
from curarium.llm.boosting import BoostedTrees
from curarium.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_span_model,
)
from curarium.llm.personal_examples import generate_synthetic_examples
from curarium.llm.queries import personal_data_findings
from curarium.llm.spans import find_matches
from tests.llm import brute_force
from tests.llm.labelled_sentences import NON_PII_SENTENCES, PII_SENTENCES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PYTHON_NODE_PATTERN,
    make_corpus,
    random_texts,
)
from tests.support import to_multiset, get_physical_plan, rows, table

FRAGMENTS = [
    *"a@b.c @ _x . . - + +1 ( ) 0 7 255 256 007. 1.2. 4111 1111 4111111111111111 é \U0001f9ec ٣".split(),
    " ",
    " ",
    "\n",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(spark, tmp_path):
    texts = [
        *random_texts(FRAGMENTS, 1500, 30),
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "é a@b.example 10.0.0.1\n" * 3000,
    ]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = personal_data_findings(spark, tmp_path)
    totals = np.zeros(4)
    for row in findings_df.collect():
        expected = brute_force.personal_data(texts[row.doc_id])
        assert row.base_sha256 == brute_force.sha256(
            brute_force.format_spans(expected)
        ), texts[row.doc_id][:200]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected)
            for kind in ("email", "ip", "card", "phone")
        )
        assert set(row.spans.split(",")) >= set(
            brute_force.format_spans(expected).split(",")
        ) - {""}
        totals += row[1:5]
    assert totals.min() > 5
    assert not re.search(
        f"{PYTHON_NODE_PATTERN}|Exchange", get_physical_plan(findings_df)
    )


def test_prefilter_keeps_all_obfuscated_email_variants(spark, monkeypatch):
    def make_variants(word):
        return [
            f" {word} ",
            *(
                f"{gap}{a}{word}{b}{gap}"
                for gap, a, b in product(["", " "], "[(", "])")
            ),
        ]

    texts = [
        f"write to kim{at}lab{dot}org"
        for at in [*make_variants("at"), " @ "]
        for dot in [*make_variants("dot"), "."]
    ]
    filtered = personal_candidates.find_candidate_spans(col("text"))
    monkeypatch.setattr(
        personal_candidates, "find_matches", lambda *args: find_matches(*args[:3])
    )
    unfiltered = personal_candidates.find_candidate_spans(col("text"))
    for text, actual, expected in (
        make_corpus(spark, texts).select("text", filtered, unfiltered).collect()
    ):
        assert actual == expected, text
        assert [(span.kind, span.start, span.end) for span in actual] == [
            ("email", 9, len(text))
        ]


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark, model):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "a@b" + ".c" * 100_000,
        "+1" + " " * 300_000,
        "a dot " * 50_000,
    ]
    spans_df = find_personal_data(make_corpus(spark, texts), model).selectExpr(
        "doc_id", "inline(personal_data)"
    )
    assert rows(spans_df, "doc_id", "kind", "start", "end") == to_multiset(
        (2, "email", 0, 200_003)
    )


def test_boosted_trees_learn_calibrated_feature_interaction_and_run_as_sql(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (9000, 3))
    true_probs = np.where((features[:, 0] > 2) ^ (features[:, 1] > 6), 0.9, 0.2)
    labels = rng.random(9000) < true_probs
    trees = BoostedTrees.fit(features[:6000], labels[:6000], tree_count=8).calibrated(
        features[6000:], labels[6000:]
    )
    assert np.abs(trees.probabilities(features) - true_probs).mean() < 0.03
    scored_df = table(
        spark, "x array<int>", *[(row,) for row in features[:50].tolist()]
    ).selectExpr(trees.as_sql("x"))
    assert [score for (score,) in scored_df.collect()] == pytest.approx(
        trees.probabilities(features[:50])
    )


def test_precision_and_recall_on_held_out_examples(spark, model):
    results = find_personal_data(
        generate_synthetic_examples(spark, 1500, seed=1), model
    ).collect()
    flagged, has_pii = (
        np.array([bool(row[name]) for row in results])
        for name in ("personal_data", "spans")
    )
    # Exclude base spans, which bypass the model: a version number such as 2.1.0.3 is always reported as an IP address.
    model_flagged = np.array(
        [any(not span.is_base for span in row.personal_data) for row in results]
    )
    assert has_pii[model_flagged].mean() >= 0.98
    assert flagged[has_pii].mean() >= 0.95


def test_precision_and_recall_per_kind_on_labelled_sentences(
    spark, model, sample_texts
):
    excerpts = (text[:400] for text in sample_texts.values() if len(text) > 400)
    fillers = [text for text in excerpts if not re.search("[0-9@]| at ", text)]
    positives = [
        (kind, sentence)
        for kind, sentences in PII_SENTENCES.items()
        for sentence in sentences
    ]
    texts, expected = [], set()
    for doc_id, (kind, sentence) in enumerate(
        [*positives, *((None, sentence) for sentence in NON_PII_SENTENCES)]
    ):
        annotated = f"{fillers[doc_id % len(fillers)]}.\n{sentence} {fillers[-doc_id % len(fillers)]}"
        texts.append(re.sub("[«»]", "", annotated))
        expected |= (
            {(doc_id, kind, annotated.index("«"), annotated.index("»") - 1)}
            if kind
            else set()
        )
    spans_df = find_personal_data(make_corpus(spark, texts), model).selectExpr(
        "doc_id", "inline(personal_data)"
    )
    predicted = set(rows(spans_df, "doc_id", "kind", "start", "end"))
    mismatches = [
        (kind, texts[doc_id][start:end])
        for doc_id, kind, start, end in predicted ^ expected
    ]
    for kind in PII_SENTENCES:
        n_correct, n_predicted, n_expected = (
            sum(span[1] == kind for span in spans)
            for spans in (predicted & expected, predicted, expected)
        )
        assert min(n_correct / n_predicted, n_correct / n_expected) >= 0.9, mismatches
    assert len(set(model.thresholds.values())) > 1


def test_context_disambiguates_matches_with_the_same_format(spark, model):
    cases = {
        "Please call 415-555-0134 after six.": "Please call <PERSONAL> after six.",
        "Your order 415-555-0134 has shipped.": None,
        "\U0001f9ec write to kim [at] lab [dot] org, or k@lab.example": "\U0001f9ec write to <PERSONAL>, or <PERSONAL>",
        "Visa 4111 1111 1111 1112.": "Visa <PERSONAL>.",
        "The code is available at github.com for all.": None,
        "She works at amazon.com now.": None,
        "write to kim at lab.org": "write to <PERSONAL>",
        "Tel. +1 (415) 555-0134": "Tel. <PERSONAL>",
        "On 2021-03-14 at 12:30:45 pi was 3.14159265, said 1 250 000 people.": None,
    }
    assert rows(
        redact_personal_data(make_corpus(spark, cases), model), "text"
    ) == to_multiset(*[(redacted or text,) for text, redacted in cases.items()])


def test_handles_nulls_duplicates_column_collisions_empty_input_and_empty_training_set(
    spark, model
):
    records = [
        (None, None),
        (1, "a@b.example, call 415-555-0134"),
        (1, "a@b.example, call 415-555-0134"),
    ]
    documents_df = table(
        spark,
        "doc_id bigint, text, features, personal_data",
        *[(*row, "x", "y") for row in records],
    )
    expected = [
        (doc_id, text and "<PERSONAL>, call <PERSONAL>", "x", "y")
        for doc_id, text in records
    ]
    assert rows(redact_personal_data(documents_df, model)) == to_multiset(*expected)
    assert find_personal_data(make_corpus(spark, []), model).isEmpty()
    untrained_df = find_personal_data(
        documents_df, train_span_model(generate_synthetic_examples(spark, 0))
    )
    assert rows(untrained_df.selectExpr("explode(personal_data.kind)")) == to_multiset(
        ("email",), ("email",)
    )
