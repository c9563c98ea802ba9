import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curarium.llm import tokens
from curarium.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER, stored_tokens
from curarium.llm.token_store import write_token_store
from curarium.llm.tokens import CachingEncoder, get_tokenizer_path
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_texts
from tests.support import to_multiset, get_physical_plan, rows, table

SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u180e",
    "\u200b",
    "\ufeff",
    "\0",
]
FRAGMENTS = [
    *SPACES,
    *[" ", "\n"] * 12,
    *"a It 's ' ll 12 , !? é e\u0301 \u0301 à Σ ΟΣ İ 日本 \U0001f9ec <|endoftext|>".split()
    * 2,
]
LATIN = [*map(chr, range(0x41, 0x100)), *[" "] * 60]
TEXTS = [*random_texts(FRAGMENTS, 300, 200), *EDGE_CASE_TEXTS, "long text " * 30_000]


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding_across_cache_evictions(
    name, monkeypatch
):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 250_000)
    encoder = CachingEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    assert encoder.by_word
    cache_sizes = []
    for seed in range(4):
        texts = [
            "",
            *random_texts(FRAGMENTS if seed < 3 else LATIN, 1000, 30, seed),
            "",
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            brute_force.token_ids(text, name, 0)[:-1] for text in texts
        ]
        cache_sizes.append(encoder.pieces.nbytes + encoder.ids.nbytes)
    assert min(cache_sizes) == 0 < max(cache_sizes) <= 250_000
    assert encoder.encode(pa.array([""])).to_pylist() == [[]]


@pytest.mark.parametrize("change", [{"use_regex": False}, {"add_prefix_space": True}])
def test_per_word_encoding_is_disabled_for_incompatible_pre_tokenizers(change):
    config = json.loads(Path(get_tokenizer_path(STORE_TOKENIZER)).read_text("utf-8"))
    config["pre_tokenizer"] |= change
    assert not CachingEncoder(json.dumps(config)).by_word


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_round_trips_token_ids_and_supports_range_reads(
    spark, tmp_path, encoding, stored_as
):
    documents_df = (
        make_corpus(spark, TEXTS).selectExpr("*", "doc_id % 3 AS topic").repartition(5)
    )
    options = {
        "metadata": ["topic"],
        "encoding": encoding,
        "row_group_bytes": 16_000,
        "page_documents": 8,
        "shards": 3,
    }
    store = write_token_store(
        documents_df, get_tokenizer_path(STORE_TOKENIZER), 2, str(tmp_path), **options
    )
    all_ids = []
    for doc_id, row in enumerate(store.documents().orderBy("doc_id").collect()):
        ids = brute_force.token_ids(TEXTS[doc_id], STORE_TOKENIZER, 2)
        assert tuple(row) == (doc_id, len(all_ids), len(ids), ids, doc_id % 3)
        all_ids += ids
    for start, stop in [
        (0, 1),
        (777, 40_000),
        (len(all_ids) - 5, len(all_ids) + 5),
        (9, 9),
    ]:
        parts = store.token_range(start, stop).orderBy("start").collect()
        assert [token for part in parts for token in part.token_ids] == all_ids[
            start:stop
        ]

    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(store.path, "tokens.parquet").glob("*.parquet"))
    ]
    assert [
        key for file in files for key in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(len(TEXTS)))
    assert all(file.num_row_groups > 1 for file in files)
    column_chunk = (
        files[0]
        .metadata.row_group(0)
        .column(files[0].schema_arrow.get_field_index("token_ids"))
    )
    assert stored_as in " ".join(column_chunk.encodings)
    assert column_chunk.has_column_index and column_chunk.has_offset_index
    plan = get_physical_plan(store.documents().filter("doc_id = 7").select("start"))
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    tokenizer_path = get_tokenizer_path(STORE_TOKENIZER)
    documents_df = table(
        spark,
        "doc_id bigint, text, shard",
        (5, "b", "x"),
        (5, None, "x"),
        (None, "a", "x"),
        (5, "b", "x"),
    )
    stored_df = write_token_store(documents_df, tokenizer_path, 2).documents()
    assert rows(stored_df, "doc_id", "start", "n_tokens") == to_multiset(
        (None, 0, 2), (5, 2, 1), (5, 3, 2), (5, 5, 2)
    )
    assert (
        write_token_store(make_corpus(spark, []), tokenizer_path, 2)
        .documents()
        .isEmpty()
    )
    with pytest.raises(ValueError, match="itself uses the column names shard"):
        write_token_store(documents_df, tokenizer_path, 2, metadata=["shard"])


def test_skewed_doc_id_is_split_across_shards_and_stays_sorted(spark):
    records = sorted((7 if n % 2 else n, f"text {n}") for n in range(800))
    store = write_token_store(
        table(spark, "doc_id bigint, text", *records),
        get_tokenizer_path(STORE_TOKENIZER),
        2,
    )
    assert max(shard.n_documents for shard in store.shards().collect()) < 200
    stored = [
        (row.doc_id, row.token_ids)
        for row in store.documents().orderBy("start").collect()
    ]
    assert stored == [
        (doc_id, brute_force.token_ids(text, STORE_TOKENIZER, 2))
        for doc_id, text in records
    ]


def test_stored_tokens_match_brute_force_on_sample_data(
    spark, sample_dir, sample_texts
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = brute_force.token_ids(text, STORE_TOKENIZER, 2)
        expected.append((doc_id, start, len(ids), brute_force.crc32(ids)))
        start += len(ids)
    assert rows(stored_tokens(spark, sample_dir)) == to_multiset(*expected)
