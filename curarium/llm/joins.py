"""Join computed results back to a corpus, avoiding a shuffle of the corpus where possible."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, struct, to_json

from curarium.runtime.scratch import materialize
from curarium.scaling.skew import equi_join, lookup

BROADCAST_SETTING = "spark.curarium.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with the row count and uncompressed size observed during the write."""

    table: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> MaterializedTable:
        """Materialize a DataFrame to the shared scratch directory, recording its row count and size."""
        observation = Observation()
        size_expr = F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES)
        materialized_df = materialize(
            df.observe(observation, count("*").alias("rows"), size_expr.alias("size"))
        )
        return cls(
            materialized_df, observation.get["rows"], observation.get["size"] or 0
        )

    def attach(
        self,
        corpus_df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        *,
        spread_by: Sequence[str],
        nulls_match: bool = False,
    ) -> DataFrame:
        """Join this table, which should have few rows per join key, to a corpus.

        The table is broadcast only if its measured size is within the session setting
        ``spark.curarium.llm.maxBroadcastBytes``. Otherwise a shuffle join is used, with hot
        keys salted by the ``spread_by`` columns. Both strategies return the same rows.
        """
        if self.size_bytes <= int(
            corpus_df.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        ):
            return equi_join(
                corpus_df, broadcast(self.table), on, how, nulls_match=nulls_match
            )
        return lookup(
            corpus_df, self.table, on, how, spread_by=spread_by, nulls_match=nulls_match
        )
