"""Queries that run the corpus operators on a data directory, each returning a report with one row per document or piece.

The input tables are ``documents (doc_id, text, lang, source, n_chars)``, ``pages (page_id, url, html)``,
``benchmark (item_id, text)`` and ``embeddings (vec_id, embedding, label)``. Large results such as ids
and spans are reported as digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, expr, length, sha2, size

from curarium.functions import sql
from curarium.llm import personal_candidates, secret_scan
from curarium.llm.decontamination import find_contamination
from curarium.llm.hard_negatives import mine_hard_negatives
from curarium.llm.html_extraction import extract_main_text
from curarium.llm.language_id import identify_languages, train_language_model
from curarium.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from curarium.llm.neighbours import compare_with_next
from curarium.llm.packing import tokenize_into_pieces, pack_pieces
from curarium.llm.personal_data import find_personal_data, train_span_model
from curarium.llm.personal_examples import generate_synthetic_examples
from curarium.llm.spans import describe, filter_spans_by_kind
from curarium.llm.token_counts import count_tokens
from curarium.llm.token_store import write_token_store
from curarium.llm.tokens import ids_crc32, get_tokenizer_path
from curarium.llm.vectors import to_fixed_point
from curarium.llm.warc import resolve_revisits, write_archive
from curarium.llm.whitening import fit_whitening, identity_error, whiten
from curarium.runtime.scratch import materialize
from curarium.sources.tables import DataDir, read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
# Whitening uses unsigned fixed-point values, so sums are exact regardless of aggregation order.
FIXED_POINT_SCALE = 1024
FIXED_POINT_OFFSET = 100_000


def _array_size_as(values: Column, name: str) -> Column:
    return size(values).cast("bigint").alias(name)


def _span_summary_columns(
    spans: Column, base_spans: Column, kinds: list[str]
) -> list[Column]:
    counts = [
        _array_size_as(filter_spans_by_kind(base_spans, kind), f"n_{kind}")
        for kind in kinds
    ]
    return [
        *counts,
        sha2(describe(base_spans), 256).alias("base_sha256"),
        describe(spans).alias("spans"),
    ]


def main_texts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each page's main text and the path of the container it was extracted from."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "content_path", "by_consensus"
    )


def archived_pages(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read them back and report each record's type and full payload size and digest."""
    records_df = write_archive(read_table(spark, data_dir, "pages"), out_dir).records()
    metrics = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    metrics_df = materialize(
        records_df.withColumns(metrics).drop("payload", "url", "stated_digest")
    )
    return resolve_revisits(metrics_df, list(metrics)).select(
        "page_id", *metrics, "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each document's language. A deterministic quarter is ``held_out`` from training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's near-duplicate group. Near duplicates share at least 80% of their word bigrams."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def benchmark_overlap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how many words of each document fall within benchmark 10-grams, and which items they match."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination_df = find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size_as(col("item_ids"), "n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each document's secrets, with counts of live ones and widely copied examples. The owner is ``source``."""
    secrets = col("secrets")
    scanned_df = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id",
        *_span_summary_columns(
            secrets,
            filter_spans_by_kind(secrets, *secret_scan.BASE_KINDS),
            secret_scan.BASE_KINDS,
        ),
        _array_size_as(F.filter(secrets, lambda s: s["verdict"] == "live"), "n_live"),
        _array_size_as(
            F.filter(secrets, lambda s: s["verdict"] == "example"), "n_example"
        ),
    )


def packed_pieces(
    spark: SparkSession, data_dir: DataDir, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and report the position of each piece."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces_df = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_path, PACKING_END_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", ids_crc32("token_ids")).drop("token_ids")
    )


def personal_data_findings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each document's PII: the base spans and the spans added by the default model."""
    spans = col("personal_data")
    annotated_df = find_personal_data(
        read_table(spark, data_dir, "documents"),
        train_span_model(generate_synthetic_examples(spark)),
    )
    base_spans = F.filter(spans, lambda s: s["is_base"])
    return annotated_df.select(
        "doc_id",
        *_span_summary_columns(spans, base_spans, personal_candidates.BASE_KINDS),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids, then read them back and report their offset and checksum."""
    tokenizer_path = get_tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    store = write_token_store(
        read_table(spark, data_dir, "documents"), tokenizer_path, STORE_END_ID, out_dir
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32")
    )


def document_fingerprints(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's fingerprint and how well it aligns with the next document's, in descending id order."""
    compared_df = compare_with_next(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return compared_df.select("doc_id", "fingerprint", "near_next")


def token_counts(
    spark: SparkSession,
    data_dir: DataDir,
    tokenizer_dir: str | None = None,
    context_tokens: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts_df = count_tokens(
        documents, get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > context_tokens)


def whitened_embeddings(
    spark: SparkSession, data_dir: DataDir, components: int = 8
) -> DataFrame:
    """Return each valid embedding's whitened coordinate on each leading component, with its explained variance ratio.

    ``deviation`` is the squared distance from the mean times ``n`` squared. It is exact, or null if
    it overflows a long. ``identity_error`` is computed over all whitened rows.
    """
    fixed_point = to_fixed_point(
        col("embedding"), FIXED_POINT_SCALE, FIXED_POINT_OFFSET
    ).alias("embedding")
    embeddings_df = materialize(
        read_table(spark, data_dir, "embeddings").select("vec_id", fixed_point)
    )
    model = fit_whitening(embeddings_df, components)
    whitened_df = whiten(embeddings_df, model)
    n = model.moments.count
    sums_sql = sql.array((f"{total}L" for total in model.moments.sums), "bigint")
    centered_sql = (
        f"zip_with(embedding, {sums_sql}, (entry, total) -> {n}L * entry - total)"
    )
    deviation_sql = f"aggregate({centered_sql}, 0L, (so_far, gap) -> try_add(so_far, try_multiply(gap, gap)))"
    deviations_df = whitened_df.selectExpr(
        "vec_id", f"{deviation_sql} AS deviation", "whitened"
    )
    # Use an outer explode: with a plain one, Spark recomputes the whitening for each row to check for empty arrays.
    coordinates_df = deviations_df.selectExpr(
        "vec_id", "deviation", "posexplode_outer(whitened)"
    ).filter("pos IS NOT NULL")
    return coordinates_df.selectExpr(
        "vec_id",
        "pos + 1 AS component",
        f"{n}L AS n",
        "deviation",
        "col AS whitened",
        f"{sql.array((f'{ratio!r}D' for ratio in model.explained), 'double')}[pos] AS explained",
        f"{identity_error(whitened_df, model)!r}D AS identity_error",
    )


def hard_negatives(
    spark: SparkSession, data_dir: DataDir, anchors: str = "vec_id % 50 = 0"
) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every embedding matching the SQL predicate."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"), expr(anchors))
