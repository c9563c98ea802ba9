import zlib
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from curarium.llm.byte_cnn import ByteNetwork
from curarium.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from curarium.llm.queries import predicted_languages
from tests.llm.support import make_corpus
from tests.support import to_multiset, get_physical_plan, read_rows, rows, table

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "open": ["ka", "lo", "mi"],
    "closed": ["ak", "ol", "im"],
    "greek": ["κα", "λο", "μι"],
}


def generate_text(language, n_words, seed=0):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    class_sizes = {"open": 900, "closed": 60, "greek": 5}
    examples = [
        (generate_text(language, 40, seed), language)
        for language, size in class_sizes.items()
        for seed in range(size)
    ]
    return table(
        spark,
        "text, lang",
        *examples,
        (None, "ghost"),
        ("123", "ghost"),
        ("unlabelled", None),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_examples=200, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(rng.normal(size=shape) for shape in ((256, 2), (6, 5), 5, (5, 3), 3))
    )
    windows = rng.integers(0, 9, (4, 7))
    classes = np.array([0, 1, 2, 1])

    def compute_loss(**weights):
        return -np.log(
            replace(network, **weights).predict(windows)[np.arange(4), classes]
        ).mean()

    for name, gradient in vars(network.gradients(windows, classes)).items():
        step = rng.normal(size=gradient.shape) * 1e-3
        loss_plus, loss_minus = (
            compute_loss(**{name: vars(network)[name] + sign * step})
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )


def test_predicts_from_full_text_and_learns_rare_languages(spark, model):
    texts = [
        f"{generate_text('open', 2000)} {generate_text('closed', 30_000)}",
        generate_text("greek", 5, 9).upper(),
        generate_text("open", 6, 999),
    ]
    predictions_df = identify_languages(make_corpus(spark, texts), model)
    assert rows(predictions_df, "doc_id", "lang_pred") == to_multiset(
        (0, "closed"), (1, "greek"), (2, "open")
    )
    assert predictions_df.filter("score BETWEEN 0.8 AND 1").count() == 3
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.repartition(3), max_examples=200, steps=150
    )
    assert retrained_model.languages == model.languages == ("closed", "greek", "open")
    assert np.array_equal(retrained_model.network.filters, model.network.filters)


def test_handles_non_alphabetic_text_duplicates_column_collisions_and_empty_training_set(
    spark, model
):
    texts = [None, "", " 12 !? \U0001f9ec", "kalo mika", "kalo mika"]
    documents = table(
        spark, "text, score, row", *[(text, "old", "kept") for text in texts]
    )
    predictions_df = identify_languages(documents, model)
    assert rows(predictions_df.selectExpr("lang_pred", "score > 0")) == to_multiset(
        *[("und", False)] * 3, *[("open", True)] * 2
    )
    assert rows(filter_by_language(documents, model)) == to_multiset(
        *[("kalo mika", "old", "kept")] * 2
    )
    assert filter_by_language(documents, model, languages=["greek"]).isEmpty()

    untrained_model = train_language_model(table(spark, "text, lang"))
    assert rows(
        identify_languages(documents, untrained_model), "lang_pred", "score"
    ) == to_multiset(*[("und", 0.0)] * 5)
    assert filter_by_language(documents, untrained_model).count() == 2
    assert identify_languages(make_corpus(spark, []), model).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    true_labels = {
        document["doc_id"]: document["lang"]
        for document in read_rows(sample_dir, "documents")
    }
    held_out = predicted_languages(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.97
    )


def test_predictions_match_reference_and_ties_resolve_to_first_language(model):
    network = model.network
    texts = [
        generate_text("open", 3),
        f"{generate_text('closed', 40)} 12 {generate_text('greek', 9)}".upper(),
    ]

    def predict_probabilities(window):
        padded = window + b"\xff" * (model.window + network.reach - 1 - len(window))
        patches = [
            network.embedding[list(padded[offset : offset + network.reach])].ravel()
            for offset in range(model.window)
        ]
        max_pooled = [
            max(patch @ weights for patch in patches) for weights in network.filters.T
        ]
        features = np.maximum(max_pooled + network.filter_bias, 0).astype(float)
        exp_logits = np.exp(features @ network.output + network.output_bias)
        return exp_logits / exp_logits.sum()

    for text, language, score in zip(
        texts, *model.predict(pa.array(texts)), strict=True
    ):
        text_bytes = text.lower().encode()
        windows = [
            text_bytes[start : start + model.window]
            for start in range(0, len(text_bytes), model.window)
        ]
        votes = sum(
            predict_probabilities(window)
            * sum(byte > 127 or chr(byte).isalpha() for byte in window)
            for window in windows
        )
        assert (language, score) == (
            model.languages[votes.argmax()],
            pytest.approx(votes.max() / votes.sum(), abs=1e-5),
        )
    uniform_network = replace(
        network, output=0 * network.output, output_bias=0 * network.output_bias
    )
    assert set(replace(model, network=uniform_network).predict(pa.array(texts))[0]) == {
        "closed"
    }
