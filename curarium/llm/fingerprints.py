"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer is a sequence of ``k`` consecutive words. It is a closed syncmer, or anchor, if its s-mer
(``s`` consecutive words) with the smallest hash is the first or the last. Selection depends only on
the k-mer itself, so every copy of a passage yields the same anchors. About 2 in ``k - s + 1`` k-mers
are anchors, and any passage of ``2k - s - 1`` words contains at least one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    lpad,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from curarium.functions.sql import quote
from curarium.llm.spans import let, null_as_empty

# Words are runs of up to 32 visible characters. Thai, Lao, Chinese and Japanese, which lie between these
# ranges, are written without spaces, so each of their characters counts as a word.
WORD_PATTERN = r"[!-\u0DFF]{1,32}+|[\u0F00-\u2E7F\uA000-\x{10FFFF}]{1,32}+|\S"
CHARACTER_PATTERN = "(?s)."
_HEX_DIGITS = 8
# A (key, position) pair is packed into one sortable bigint, with this many low bits for the position.
_POSITION_BITS = 30


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths, measured in tokens that match the ``unit`` regex."""

    k: int = 8
    s: int = 2
    unit: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s <= self.k - 3:
            raise ValueError(
                "s must be positive and at least 3 less than k, or most k-mers would be anchors"
            )

    def anchors(self, text: Column) -> Column:
        """Return the text's closed syncmers in order, as ``(position, hash)`` structs with a 32-bit hash.

        The text is padded at both ends so that every word is covered by an anchor, even in a one-word
        text. Positions are zero-based word offsets, and are negative for anchors that start in the padding.
        """
        k, s = self.k, self.s

        def select_anchors(words: Column, smer_hashes: Column) -> Column:
            def is_closed(start: Column) -> Column:
                interior_min = least(
                    *(smer_hashes[start + offset] for offset in range(1, k - s))
                )
                return (
                    least(smer_hashes[start], smer_hashes[start + k - s])
                    <= interior_min
                )

            def build_anchor(start: Column) -> Column:
                covering_hashes = (
                    smer_hashes[start + offset]
                    for offset in (*range(0, k - s, s), k - s)
                )
                kmer_hash = shiftrightunsigned(
                    xxhash64(*covering_hashes), 64 - 4 * _HEX_DIGITS
                )
                return struct(
                    (start - k + 1).alias("position"), kmer_hash.alias("hash")
                )

            return transform(
                F.filter(sequence(lit(0), size(words) - k), is_closed), build_anchor
            )

        def extract_anchors(words: Column) -> Column:
            starts = sequence(lit(0), size(words) - s)
            smer_hashes = transform(
                starts,
                lambda start: xxhash64(*(words[start + offset] for offset in range(s))),
            )
            has_words = size(words) > 2 * (k - 1)
            return when(
                has_words,
                let(smer_hashes, lambda hashes: select_anchors(words, hashes)),
            ).otherwise(array())

        tokens = regexp_extract_all(null_as_empty(text), lit(self.unit), 0)
        hashed_words = transform(tokens, lambda word: xxhash64(word))
        padding = array_repeat(lit(0).cast("bigint"), k - 1)
        return let(concat(padding, hashed_words, padding), extract_anchors)


def encode_fingerprint(hashes: Column) -> Column:
    """Encode anchor hashes in order as one string, with eight hexadecimal digits per hash."""
    return array_join(
        transform(hashes, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )


def decode_fingerprint(fingerprint: Column) -> Column:
    """Decode a fingerprint into its anchor hashes. This is the inverse of :func:`encode_fingerprint`."""
    parts = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(parts, lambda part: conv(part, 16, 10).cast("bigint"))


def _pack_key_position(key: Column, position: Column) -> Column:
    return shiftleft(key.cast("bigint"), _POSITION_BITS) + position


def _unpack_key(packed: Column) -> Column:
    return shiftright(packed, _POSITION_BITS)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND((1 << _POSITION_BITS) - 1)


def _split_into_runs(
    items: Column, is_same_run: Callable[[Column, Column], Column]
) -> Column:
    """Split a non-empty array into maximal runs in which ``is_same_run`` holds for every adjacent pair."""
    run_starts = F.filter(
        sequence(lit(0), size(items) - 1),
        lambda i: (i == 0) | ~is_same_run(items[i - 1], items[i]),
    )

    def slice_runs(starts: Column) -> Column:
        ends = array_append(F.slice(starts, 2, size(starts)), size(items))
        return zip_with(
            starts, ends, lambda start, end: F.slice(items, start + 1, end - start)
        )

    return let(run_starts, slice_runs)


def _match_anchor_positions(left_hashes: Column, right_hashes: Column) -> Column:
    """Return the positions of shared anchors in the right fingerprint, ordered by their position in the left.

    The n-th occurrence on each side is paired, so repeated anchors cost no more than unique ones.
    """

    def tag_with_side(side: int, values: Column) -> Column:
        return transform(
            values,
            lambda value, position: _pack_key_position(2 * value + side, position),
        )

    def match_groups(groups: Column) -> Column:
        def pair_with_next(group: Column, i: Column) -> Column:
            next_group = get(groups, i + 1)
            pairs = zip_with(
                group,
                next_group,
                lambda left, right: _pack_key_position(
                    _unpack_position(left), _unpack_position(right)
                ),
            )
            return when(
                _unpack_key(group[0]).bitwiseXOR(_unpack_key(next_group[0])) == 1,
                array_compact(pairs),
            )

        return flatten(array_compact(transform(groups, pair_with_next)))

    merged = sort_array(
        concat(tag_with_side(0, left_hashes), tag_with_side(1, right_hashes))
    )
    groups = let(
        merged,
        lambda items: _split_into_runs(
            items, lambda prev, item: _unpack_key(prev) == _unpack_key(item)
        ),
    )
    return transform(
        sort_array(let(groups, match_groups)), lambda pair: _unpack_position(pair)
    )


def _longest_increasing_subsequence_length(positions: Column) -> Column:
    """Return the length of the longest increasing subsequence of an array of distinct numbers.

    Elements adjacent in both array order and sorted order form a run, which is included or skipped as a
    whole. Only reordered runs need to be compared with each other, and in-place edits create none.
    """
    by_value = sort_array(
        transform(positions, lambda position, i: _pack_key_position(position, i))
    )
    runs = let(
        by_value,
        lambda items: _split_into_runs(
            items,
            lambda prev, item: _unpack_position(item) == _unpack_position(prev) + 1,
        ),
    )

    def extend_chains(chains: Column, run: Column) -> Column:
        run_start = _unpack_position(run[0])
        longest_chain = array_max(
            F.filter(chains, lambda chain: _unpack_position(chain) < run_start)
        )
        return array_append(
            chains,
            _pack_key_position(
                coalesce(_unpack_key(longest_chain), lit(0)) + size(run), run_start
            ),
        )

    return _unpack_key(
        array_max(aggregate(runs, array().cast("array<bigint>"), extend_chains))
    )


def _count_aligned_anchors(left_hashes: Column, right_hashes: Column) -> Column:
    """Return the length of the longest match chain. It always includes the common prefix, so only the suffixes are searched."""
    is_equal = array_append(
        zip_with(left_hashes, right_hashes, lambda left, right: left.eqNullSafe(right)),
        False,
    )

    def count_aligned(first_mismatch: Column) -> Column:
        suffixes = [
            F.slice(hashes, first_mismatch, size(hashes))
            for hashes in (left_hashes, right_hashes)
        ]
        has_overlap = size(array_intersect(*suffixes)) > 0
        return (
            first_mismatch
            - 1
            + when(
                has_overlap,
                _longest_increasing_subsequence_length(
                    _match_anchor_positions(*suffixes)
                ),
            ).otherwise(0)
        )

    return let(array_position(is_equal, False).cast("int"), count_aligned)


def fingerprint_similarity(left_hashes: Column, right_hashes: Column) -> Column:
    """Return the fraction of two fingerprints' anchors that align, from 0 to 1. Two empty fingerprints score 1.

    The alignment is the longest chain of matching anchors that preserves the order of both texts.
    Its length is divided by the total number of anchors, counting each aligned pair once. Insertions
    and deletions therefore affect only their own anchors, but a moved passage does not count as aligned.
    """
    aligned = _count_aligned_anchors(left_hashes, right_hashes)
    total = size(left_hashes) + size(right_hashes)
    return let(
        aligned, lambda count: coalesce(try_divide(count, total - count), lit(1.0))
    )


def fingerprint_documents(
    documents: DataFrame,
    syncmers: SyncmerConfig = SyncmerConfig(),
    text: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` columns for each full text, prefixed with ``prefix``, without a shuffle.

    Returns one row per input row, and identical texts have identical fingerprints. A text that is null or
    has no words gets no anchors and an empty fingerprint. A k-mer whose minimum s-mer occurs both at an
    edge and in the interior is an anchor. Existing columns with the output names are overwritten, and empty
    input gives empty output. Long texts are not split, and each uses about 20 times its size in memory.
    """
    anchors_df = documents.withColumn(
        f"{prefix}anchors", syncmers.anchors(col(quote(text)))
    )
    return anchors_df.withColumn(
        f"{prefix}fingerprint", encode_fingerprint(col(f"{prefix}anchors.hash"))
    )


def align_pairs(
    pairs: DataFrame, syncmers: SyncmerConfig = SyncmerConfig(), min_anchors: int = 2
) -> DataFrame:
    """Find the aligned regions of each document pair ``(left_id, right_id, left_anchors, right_anchors)``.

    Shared anchors with the same left-to-right offset are grouped into one match. Returns the ids with
    ``left_start``, ``right_start``, ``n_words`` and ``n_anchors``, using the same positions as the anchors.

    Every occurrence of an anchor is matched with every occurrence in the other document. Evenly spaced
    occurrences are matched as whole runs, so the cost stays linear for a heavily repeated word or line.
    """
    id_cols = ["left_id", "right_id"]

    def explode_runs(positions_col: str) -> Column:
        run_starts, run_ends = (
            f"filter({positions_col}, (at, n) -> NOT get({positions_col}, n {sign} 1) <=> at {sign} stride)"
            for sign in "-+"
        )
        return expr(
            f"explode(zip_with({run_starts}, {run_ends}, (low, high) -> named_struct('low', low, 'high', high)))"
        )

    sides_df = pairs.select(
        *id_cols,
        posexplode(array("left_anchors", "right_anchors")).alias("side", "anchors"),
    )
    left_positions, right_positions = (
        sort_array(collect_set(when(col("side") == side, col("position"))))
        for side in (0, 1)
    )
    grouped_anchors = sides_df.select(*id_cols, "side", inline("anchors")).groupBy(
        *id_cols, "hash"
    )
    min_gap = expr(
        "coalesce(array_min(transform(lefts, (at, n) -> at - get(lefts, n - 1))), 1)"
    )
    positions_df = grouped_anchors.agg(
        left_positions.alias("lefts"), right_positions.alias("rights")
    ).withColumn("stride", min_gap)
    run_pairs_df = positions_df.withColumn("here", explode_runs("lefts")).withColumn(
        "there", explode_runs("rights")
    )
    shifts = expr(
        "explode(sequence(there.low - here.high, there.high - here.low, stride))"
    )
    first_position = expr("greatest(here.low, there.low - shift)")
    last_position = expr("least(here.high, there.high - shift)")
    grouped_matches = run_pairs_df.withColumn("shift", shifts).groupBy(
        *id_cols, "shift"
    )
    alignments_df = grouped_matches.agg(
        F.min(first_position).alias("left_start"),
        F.min(first_position + col("shift")).alias("right_start"),
        (F.max(last_position) - F.min(first_position) + syncmers.k).alias("n_words"),
        F.sum(
            ((last_position - first_position) / col("stride")).cast("bigint") + 1
        ).alias("n_anchors"),
    )
    return alignments_df.filter(col("n_anchors") >= min_anchors).drop("shift")
