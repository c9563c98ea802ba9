"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled text. At inference time, each text is split
into fixed-length windows covering all of its bytes, and the per-window probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substr,
    xxhash64,
)

from curarium.functions.sql import quote
from curarium.llm.batches import add_arrow_columns, lengths_to_offsets, to_byte_buffer
from curarium.llm.byte_cnn import PADDING, ByteNetwork, train_network
from curarium.llm.joins import MaterializedTable

UNDETERMINED = "und"
EXCERPT_CHARS = 512
BATCH_WINDOWS = 128
# Lookup table of the bytes that count towards a window's weight: ASCII letters and non-ASCII bytes, excluding padding.
_IS_INFORMATIVE_BYTE = bytes(
    code != PADDING and (code >= 128 or chr(code).isalpha()) for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its language labels and window length. ``network`` is None if there are no languages."""

    languages: Sequence[str]
    network: ByteNetwork | None
    window: int

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and its probability, averaged over windows weighted by informative byte count."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        )
        if self.network and len(valid_indices):
            encoded = (
                pc.utf8_lower(texts.take(valid_indices))
                .cast(pa.large_binary())
                .to_pylist()
            )
            padded = [
                text + bytes([PADDING]) * (-len(text) % self.window) for text in encoded
            ]
            buffer = b"".join(padded)
            window_offsets = lengths_to_offsets(
                [len(text) // self.window for text in padded]
            )[:-1]
            windows = np.frombuffer(buffer, np.uint8).reshape(-1, self.window)
            weights = (
                np.frombuffer(buffer.translate(_IS_INFORMATIVE_BYTE), np.uint8)
                .reshape(windows.shape)
                .sum(axis=1)
            )
            class_scores = np.add.reduceat(
                self.network.predict(windows) * weights[:, None].astype(float),
                window_offsets,
            )
            labels[valid_indices] = np.array(self.languages, object)[
                class_scores.argmax(axis=1)
            ]
            scores[valid_indices] = class_scores.max(axis=1) / class_scores.sum(axis=1)
        return labels, scores


def _sample_excerpts(labelled_df: DataFrame, max_examples: int) -> pa.Table:
    """Sample excerpts at pseudo-random offsets, roughly balanced by language and independent of partitioning."""
    language_counts = MaterializedTable.of(
        labelled_df.groupBy("lang").agg(count("*").alias("size"))
    )
    text_hash = pmod(xxhash64("text"), lit(1 << 52))
    start = 1 + pmod(text_hash, greatest(length("text") - EXCERPT_CHARS + 1, lit(1)))
    excerpts_df = labelled_df.select(
        "lang",
        text_hash.alias("draw"),
        substr("text", start, lit(EXCERPT_CHARS)).alias("text"),
    )
    # Estimate each text's rank in hash order within its language. Taking the lowest ranks balances the languages.
    ranked_df = language_counts.attach(
        excerpts_df, ["lang"], "inner", spread_by=["draw"]
    ).select((col("draw") / (1 << 52) * col("size")).alias("place"), "lang", "text")
    sampled_df = ranked_df.filter(
        (col("place") * language_counts.row_count < max_examples)
        & col("text").rlike(r"\p{L}")
    )
    return (
        sampled_df.distinct()
        .orderBy("place", "lang", "text")
        .limit(max_examples)
        .toArrow()
    )


def train_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_examples: int = 8000,
    window_size: int = 128,
    kernel_widths: Sequence[int] = (1, 2, 3, 4),
    filters_per_width: int = 12,
    steps: int = 400,
) -> LanguageModel:
    """Train a classifier for the languages in ``label_col``, ignoring rows with a null label or no letters.

    Training is deterministic regardless of row order. For many languages, increase ``filters_per_width`` and ``steps``.

    Args:
        max_examples: Maximum number of excerpts, of up to 512 characters each, collected to the driver
            for training. They are split evenly across languages.
        window_size: Length of the network's input window, in bytes.
    """
    training_df = labelled_df.select(
        *(col(quote(name)).cast("string") for name in (text_col, label_col))
    ).toDF("text", "lang")
    sample = _sample_excerpts(training_df.filter("lang IS NOT NULL"), max_examples)
    if not len(sample):
        return LanguageModel((), None, window_size)
    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    buffer, offsets = to_byte_buffer(pc.utf8_lower(sample["text"].combine_chunks()))
    sample_weights = 1 / np.bincount(class_ids)[class_ids] / len(languages)

    def sample_batch(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        indices = rng.choice(len(class_ids), BATCH_WINDOWS, p=sample_weights)
        # Truncate about half the windows to mimic short texts and the final window of longer ones.
        lengths = np.minimum(
            np.diff(offsets)[indices],
            rng.integers(4, 2 * window_size, BATCH_WINDOWS).clip(max=window_size),
        )
        starts = rng.integers(offsets[indices], offsets[indices + 1] - lengths + 1)
        crops = buffer.take(starts[:, None] + np.arange(window_size), mode="clip")
        return (
            np.where(np.arange(window_size) < lengths[:, None], crops, PADDING),
            class_ids[indices],
        )

    network = train_network(
        sample_batch, len(languages), kernel_widths, filters_per_width, steps
    )
    return LanguageModel(tuple(languages), network, window_size)


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full text. Requires no shuffle.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. Each input row produces one output row, and existing
    columns with the output names are overwritten. Empty input produces empty output. Each text is
    processed in full, using about 15 times its size in memory.
    """
    return add_arrow_columns(
        documents_df,
        col(quote(text_col)).cast("string"),
        model.predict,
        "lang_pred string, score double",
    )


def filter_by_language(
    documents_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (any by default) with at least ``min_score``, leaving them unchanged.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents_df.filter(col(quote(text_col)).rlike(r"\p{L}"))
    predictions_df = identify_languages(
        documents_df.select(
            struct("*").alias("row"), col(quote(text_col)).alias("text")
        ),
        model,
    )
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions_df.filter(
        is_target_language & (col("score") >= min_score) & (col("score") > 0)
    ).select("row.*")
