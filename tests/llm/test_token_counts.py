import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from curarium.llm import pre_tokens, queries, token_counts
from curarium.llm.pre_tokens import SentencePiecePreTokenizer, HuggingFacePreTokenizer
from curarium.llm.token_counts import count_tokens
from curarium.llm.tokens import get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_texts, random_words
from tests.support import to_multiset, rows, table

MODEL = queries.COUNTING_TOKENIZER
FRAGMENTS = [
    *"the The ing n't 's . , ); {} 1 2024 é e\u0301 ß ﬁ Ａ 日本 語 \U0001f9ec".split(),
    *"▁ ▁▁ <s> </s> <unk> <0x41> <|endoftext|>".split(),
    *[
        " ",
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r",
        "\t",
        "\0",
        "\u00a0",
        "\u3000",
        "\ufeff",
        "\ufffd",
    ],
]


def reference_token_counts(path, texts):
    if path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
        return [len(encode(text or "")) for text in texts]
    encode = Tokenizer.from_file(path).encode
    return [len(encode(text or "", add_special_tokens=False)) for text in texts]


def chunked_token_counts(pre_tokenizer, texts):
    chunks, offsets = pre_tokenizer.cut(pa.array(texts))
    counts = list(map(pre_tokenizer.count, chunks.to_pylist()))
    return [
        sum(counts[start:stop])
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]


@pytest.mark.parametrize("name", [MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(token_counts, "REMEMBERED_BYTES", 20_000)
    long_texts = [" ".join(random_words(Random(1), 200_000)), "語" * 20_000, " " * 5000]
    texts = [
        *random_texts(FRAGMENTS, 1500, 25),
        *long_texts,
        *random_texts(FRAGMENTS, 1500, 25, seed=2),
        *EDGE_CASE_TEXTS,
    ]
    sizes = [len((text or "").encode()) for text in texts]
    expected = zip(
        range(len(texts)),
        sizes,
        reference_token_counts(get_tokenizer_path(name), texts),
        strict=True,
    )
    assert rows(
        count_tokens(make_corpus(spark, texts), get_tokenizer_path(name))
    ) == to_multiset(*expected)


def test_respects_model_whitespace_normalization(tmp_path):
    # The appended bytes set remove_extra_whitespaces in the model's normalizer_spec.
    path = tmp_path / "collapsing.model"
    path.write_bytes(Path(get_tokenizer_path(MODEL)).read_bytes() + b"\x1a\x02\x20\x01")
    texts = random_texts(FRAGMENTS, 2000, 25)
    assert chunked_token_counts(
        SentencePiecePreTokenizer(path.read_bytes()), texts
    ) == reference_token_counts(str(path), texts)
    assert reference_token_counts(str(path), texts) != reference_token_counts(
        get_tokenizer_path(MODEL), texts
    )


def test_falls_back_to_full_text_when_tokens_span_words(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    path = tmp_path / "unsplit.json"
    path.write_text(json.dumps(config | {"pre_tokenizer": None}))
    texts = ["", "t h e", *random_texts(FRAGMENTS, 200, 25)]
    assert chunked_token_counts(
        HuggingFacePreTokenizer(path.read_bytes()), texts
    ) == reference_token_counts(str(path), texts)


def test_each_distinct_pre_token_is_counted_once_across_partitions(
    spark, monkeypatch, tmp_path
):
    log_path = tmp_path / "counted"

    class LoggingPreTokenizer(SentencePiecePreTokenizer):
        def count(self, pre_token):
            with open(log_path, "ab") as file:
                file.write(pre_token + b"\n")
            return super().count(pre_token)

    monkeypatch.setitem(
        pre_tokens._PRE_TOKENIZERS_BY_SUFFIX, ".model", LoggingPreTokenizer
    )
    documents_df = make_corpus(
        spark, ["the cat and the dog", "the dog and the bird"] * 500
    ).repartition(7)
    assert rows(
        count_tokens(documents_df, get_tokenizer_path(MODEL)), "n_tokens"
    ) == to_multiset(*[(5,)] * 1000)
    assert sorted(log_path.read_text().splitlines()) == [
        " and",
        " bird",
        " cat",
        " dog",
        " the",
    ]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    records = [
        (None, "one two"),
        (1, "one two"),
        (1, "one two"),
        (1, "é"),
        (2, None),
        (3, ""),
    ]
    documents_df = table(
        spark,
        "doc_id bigint, body, text, block, `a.b`, N_Tokens",
        *[(*row, *"wxyz") for row in records],
    )
    counts_df = count_tokens(documents_df, get_tokenizer_path(MODEL), text="body")
    assert counts_df.columns == [
        "doc_id",
        "text",
        "block",
        "a.b",
        "n_bytes",
        "n_tokens",
    ]
    expected_counts = [(7, 2), (7, 2), (7, 2), (2, 1), (0, 0), (0, 0)]
    assert rows(counts_df) == to_multiset(
        *[
            (row[0], *"wxy", *counts)
            for row, counts in zip(records, expected_counts, strict=True)
        ]
    )
    assert rows(
        count_tokens(table(spark, "text", (None,)), get_tokenizer_path(MODEL))
    ) == to_multiset((0, 0))
    assert count_tokens(make_corpus(spark, []), get_tokenizer_path(MODEL)).isEmpty()


def test_token_counts_match_reference_on_sample_data(spark, sample_dir, sample_texts):
    counts = dict(
        zip(
            sample_texts,
            reference_token_counts(get_tokenizer_path(MODEL), sample_texts.values()),
            strict=True,
        )
    )
    expected = [
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id, text in sample_texts.items()
    ]
    assert rows(queries.token_counts(spark, sample_dir)) == to_multiset(*expected)
    assert any(over_limit for *_, over_limit in expected)
