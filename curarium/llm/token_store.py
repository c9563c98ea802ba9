"""Store token ids as a Parquet list column, laid out for selective reads.

Documents are sorted by ascending id within and across files. Row groups and pages are kept small
and have statistics and page indexes, so a range of documents or tokens can be read without a full
scan, and the metadata can be read without loading any tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    left,
    lit,
    spark_partition_id,
    when,
)

from curarium.functions.sql import quote
from curarium.llm.tokens import tokenize
from curarium.runtime.filesystem import escape_glob
from curarium.runtime.session import create_literal_dataframe, get_shuffle_partitions
from curarium.scaling.skew import measure_key_distribution
from curarium.sources.versions import new_version

# Parquet writer options for each token id encoding. With dictionaries disabled, the v2 writer uses delta encoding.
ENCODINGS = {
    "dictionary": {
        "parquet.enable.dictionary": "true",
        "parquet.dictionary.page.size": str(4 << 20),
    },
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}
RESERVED_COLUMNS = ("doc_id", "shard", "shard_offset", "start", "n_tokens", "token_ids")
SHARDS_SCHEMA = "shard int, start bigint, n_tokens bigint, n_documents bigint"
# A hot id is split across shards on a text prefix of this length, which keeps Spark's range partitioning sample small.
SHARD_BOUNDARY_CHARS = 64


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store in the directory ``path``."""

    spark: SparkSession
    path: str

    def shards(self) -> DataFrame:
        """Return one row per shard, with its offset in the global token stream and its token and document counts."""
        return self.spark.read.schema(SHARDS_SCHEMA).parquet(
            escape_glob(f"{self.path}/shards.parquet")
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens``, ``token_ids`` and the metadata. Supports predicate pushdown."""
        return self._read(lit(True))

    def token_range(self, first: int, stop: int) -> DataFrame:
        """Return tokens ``[first, stop)`` of the global stream as one ``(doc_id, start, token_ids)`` per document."""
        shards = (
            self.shards()
            .filter(f"start < {stop:d} AND start + n_tokens > {first:d}")
            .orderBy("shard")
            .collect()
        )
        predicate = lit(False)
        if shards and first < stop:
            low, high = shards[0], shards[-1]
            shard = col("shard")
            offset = col("shard_offset")
            predicate = shard.between(low.shard, high.shard) & (
                (shard < high.shard) | (offset < stop - high.start)
            )
            predicate &= (shard > low.shard) | (
                offset >= self._offset_before(low.shard, first - low.start)
            )
        begin = greatest("start", lit(first))
        end = least(col("start") + col("n_tokens"), lit(stop))
        ids = F.slice(
            "token_ids",
            (begin - col("start") + 1).cast("int"),
            (end - begin).cast("int"),
        )
        return self._read(predicate).select(
            "doc_id", begin.alias("start"), ids.alias("token_ids")
        )

    def _files(self) -> DataFrame:
        return self.spark.read.parquet(escape_glob(f"{self.path}/tokens.parquet"))

    def _offset_before(self, shard: int, offset: int) -> int:
        """Return the shard offset of the document that contains ``offset``, without reading any tokens."""
        candidates = self._files().filter(
            f"shard = {shard} AND shard_offset <= {offset}"
        )
        return candidates.agg(F.max("shard_offset")).first()[0]

    def _read(self, predicate: Column) -> DataFrame:
        starts = dict(self.shards().select("shard", "start").collect())
        start_literals = ", ".join(
            f"{starts.get(shard, 0)}L" for shard in range(max(starts, default=0) + 1)
        )
        df = self._files().filter(predicate)
        metadata = [quote(name) for name in df.columns if name not in RESERVED_COLUMNS]
        start_expr = f"array({start_literals})[shard] + shard_offset AS start"
        return df.selectExpr("doc_id", start_expr, "n_tokens", "token_ids", *metadata)


def _assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Range-partition documents into shards, sorted by id and full text. A hot id can span several shards."""
    distribution = measure_key_distribution(documents, ["doc_id"])
    skew_keys = (
        [when(distribution.is_hot(), left("text", lit(SHARD_BOUNDARY_CHARS)))]
        if distribution.hot_buckets
        else []
    )
    partitioned = documents.repartitionByRange(shards, "doc_id", *skew_keys)
    return partitioned.sortWithinPartitions("doc_id", "text").withColumn(
        "shard", spark_partition_id()
    )


def write_token_store(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    out_dir: str | None = None,
    metadata: Sequence[str] = (),
    encoding: str = "dictionary",
    row_group_bytes: int = 8 << 20,
    page_documents: int = 64,
    shards: int | None = None,
) -> TokenStore:
    """Tokenize ``(doc_id, text)`` rows and write the token ids as a new version in ``out_dir``.

    Each row becomes one document, including duplicates. Null or empty text produces only ``eos_id``.
    Null ids sort first, and ties on id are broken by text. Other columns are dropped unless they are
    listed in ``metadata``. Empty input produces an empty store.

    Args:
        encoding: ``dictionary``, which suits natural-language token ids, or ``delta``.
        row_group_bytes: The row group size, which determines how much a scan holds in memory.
        page_documents: The number of documents per page, the smallest unit that a selective read decodes.
        shards: The number of files. Defaults to the session's number of shuffle partitions.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {', '.join(ENCODINGS)}")
    if conflicts := [
        name
        for name in metadata
        if name.lower() in (*RESERVED_COLUMNS, "text", "ids_before")
    ]:
        raise ValueError(
            f"the store itself uses the column names {', '.join(conflicts)}"
        )
    spark = documents.sparkSession
    sharded = _assign_shards(
        documents.select("doc_id", "text", *map(quote, metadata)),
        shards or get_shuffle_partitions(spark),
    )
    tokenized = tokenize(sharded, tokenizer_path, eos_id).withColumnRenamed(
        "ids_before", "shard_offset"
    )
    write_options = {
        "compression": "zstd",
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_documents,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": page_documents,
    }
    with new_version(spark, out_dir) as version:
        tokenized.write.options(**write_options, **ENCODINGS[encoding]).parquet(
            f"{version.path}/tokens.parquet"
        )
        sizes = sorted(
            version.read("tokens")
            .groupBy("shard")
            .agg(F.sum("n_tokens"), count("*"))
            .collect()
        )
        starts = accumulate((n_tokens for _, n_tokens, _ in sizes), initial=0)
        summary = [
            (shard, start, *counts)
            for (shard, *counts), start in zip(sizes, starts, strict=False)
        ]
        version.write(
            "shards",
            create_literal_dataframe(spark, summary, SHARDS_SCHEMA).coalesce(1),
        )
    return TokenStore(spark, version.path)
