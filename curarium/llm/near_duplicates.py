"""Near-duplicate detection with HyperMinHash LSH, sketch-based filtering and exact shingle set verification.

Documents that share an LSH band fall in the same bucket. A bucket may hold a large fraction of the
corpus, so its pairs are never enumerated. Instead:

1. Documents with identical shingle sets are linked by digest, and only one representative continues.
2. Every document is compared with the most central document of each of its buckets. This takes
   linear time and already connects most of each group.
3. A bucket that still has many documents outside its largest group, such as templated pages just below
   the threshold, is replaced by the buckets of an exact prefix filter, which prunes most of them.
4. Buckets with multiple groups are searched in tiles, using sketches and parity bitmaps, for documents
   that may link to another group. The largest group of a bucket is not compared with itself.
5. Those candidates are verified block by block, so a text is shuffled once per tile, not once per pair.

Bucket sizes are not capped, so the groups are the same as from an all-pairs comparison of every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
)

from curarium.functions.sql import quote, unique_column_name
from curarium.llm import hyperminhash
from curarium.llm.batches import add_arrow_columns, lengths_to_offsets
from curarium.llm.joins import MaterializedTable
from curarium.llm.parities import ParityBitmap, build_parity_bitmap
from curarium.llm.prefixes import assign_prefix_buckets
from curarium.llm.tiles import TileMember, compare_in_tiles
from curarium.runtime.scratch import materialize
from curarium.scaling.graphs import connected_components

# A bucket is oversized if it has more than this many documents outside its largest group.
CROWD = 16


class SketchedDocument(NamedTuple):
    """A document's representation in a tile. Estimation-only tiles have ``parities`` instead of ``shingles``."""

    size: int
    registers: np.ndarray
    shingles: np.ndarray | None = None
    parities: ParityBitmap | None = None


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for linking two documents as near duplicates.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity of two shingle sets, in percent.
        miss_rate: Upper bound on the LSH false negative rate for a pair at exactly that similarity.
        deviations: A pair is verified unless its estimate is this many standard deviations below the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-5
    deviations: float = 4.5

    def describe(self, texts: pa.Array) -> tuple:
        """Return each text's shingle count, digest, serialized sketch (size, registers, parities) and band keys."""
        shingle_sets = hyperminhash.shingle_sets(texts, self.shingle_words)
        registers = hyperminhash.compute_sketches(shingle_sets)
        band_keys = hyperminhash.band_keys(
            registers,
            hyperminhash.choose_band_width(self.min_percent / 100, self.miss_rate),
        )
        sketches = [
            len(shingles).to_bytes(8) + row.tobytes() + build_parity_bitmap(shingles)
            for shingles, row in zip(shingle_sets, registers, strict=True)
        ]
        buckets = pa.FixedSizeListArray.from_arrays(
            band_keys.ravel(), band_keys.shape[1]
        )
        return (
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            sketches,
            buckets,
        )

    def from_texts(self, texts: pa.Array) -> Iterator[SketchedDocument]:
        """Build sketches from texts, keeping their full shingle sets."""
        shingle_sets = hyperminhash.shingle_sets(texts, self.shingle_words)
        return map(
            SketchedDocument,
            map(len, shingle_sets),
            hyperminhash.compute_sketches(shingle_sets),
            shingle_sets,
        )

    @staticmethod
    def from_sketches(sketches: pa.Array) -> Iterator[SketchedDocument]:
        """Deserialize sketches produced by :meth:`describe`."""
        for data in sketches.to_pylist():
            registers = np.frombuffer(data, np.uint16, hyperminhash.BUCKETS, offset=8)
            yield SketchedDocument(
                int.from_bytes(data[:8]),
                registers,
                parities=ParityBitmap.of(data[8 + registers.nbytes :]),
            )

    def _plausible(
        self, build_side: list[TileMember], probe_side: list[TileMember]
    ) -> Iterator[tuple[TileMember, np.ndarray]]:
        """Yield each probe that has candidates, with a mask of the build rows that pass the size and sketch filters."""
        threshold = self.min_percent / 100
        registers = np.stack([member.content.registers for member in build_side])
        sizes = np.array([member.content.size for member in build_side])
        for probe in probe_side:
            size = probe.content.size
            estimate, sample_size = hyperminhash.estimate_jaccard(
                probe.content.registers, size, registers, sizes
            )
            # Sketch buckets sample the union without replacement, so estimates for small sets are almost exact.
            unsampled_fraction = np.clip(
                1 - (sample_size - 1) * (1 + threshold) / (size + sizes), 0, 1
            )
            margin = (
                self.deviations
                * np.sqrt(
                    threshold * (1 - threshold) * unsampled_fraction / sample_size
                )
                + 1 / sample_size
            )
            passes_size_filter = 100 * np.minimum(
                size, sizes
            ) >= self.min_percent * np.maximum(size, sizes)
            if (
                candidate_mask := passes_size_filter & (estimate + margin >= threshold)
            ).any():
                yield probe, candidate_mask

    def _may_link(self, left: SketchedDocument, right: SketchedDocument) -> bool:
        min_difference = left.parities.least_difference(right.parities)
        return min_difference * (100 + self.min_percent) <= (left.size + right.size) * (
            100 - self.min_percent
        )

    def suspects(
        self, build_side: list[TileMember], probe_side: list[TileMember]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(key, id, tag, 1 for a probe)`` for each member that may link to another group. Tags are group ids."""
        groups = np.array([member.tag for member in build_side])
        build_matched = np.zeros(len(build_side), bool)
        for probe, candidate_mask in self._plausible(build_side, probe_side):
            probe_sketch, probe_matched = probe.content, False
            for idx in np.flatnonzero(candidate_mask & (groups != probe.tag)).tolist():
                if not (probe_matched and build_matched[idx]) and self._may_link(
                    probe_sketch, build_side[idx].content
                ):
                    probe_matched = build_matched[idx] = True
            if probe_matched:
                yield probe.key, probe.id, probe.tag, 1
        yield from (
            (member.key, member.id, member.tag, 0)
            for member in compress(build_side, build_matched)
        )

    def _linked(
        self, build_side: list[TileMember], probe_side: list[TileMember]
    ) -> Iterator[tuple[TileMember, np.ndarray]]:
        """Yield each probe that has matches, with a mask of the build rows that pass exact Jaccard verification."""
        sizes = np.array([member.content.size for member in build_side])
        vocabulary, codes = np.unique(
            np.concatenate([member.content.shingles for member in build_side]),
            return_inverse=True,
        )
        offsets = lengths_to_offsets(sizes)[:-1]
        for probe, candidate_mask in self._plausible(build_side, probe_side):
            indices = np.searchsorted(vocabulary, probe.content.shingles) % len(
                vocabulary
            )
            in_probe = np.zeros(len(vocabulary), np.int32)
            in_probe[indices[vocabulary[indices] == probe.content.shingles]] = 1
            overlap = np.add.reduceat(in_probe[codes], offsets, dtype=np.int64)
            match_mask = candidate_mask & (
                100 * overlap
                >= self.min_percent * (sizes + probe.content.size - overlap)
            )
            if match_mask.any():
                yield probe, match_mask

    def confirmed(
        self, build_side: list[TileMember], probe_side: list[TileMember]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(probe id, match id, match tag)`` for each probe's first verified match, if any."""
        for probe, match_mask in self._linked(build_side, probe_side):
            match = build_side[match_mask.argmax()]
            yield probe.id, match.id, match.tag

    def bridges(
        self, build_side: list[TileMember], probe_side: list[TileMember]
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest over the groups joined by verified links. Tags are group ids."""
        groups, group_idx = np.unique(
            [member.tag for member in (*build_side, *probe_side)], return_inverse=True
        )
        roots = groups.copy()
        for probe, match_mask in self._linked(build_side, probe_side):
            probe_root = roots[np.searchsorted(groups, probe.tag)]
            other_roots = np.setdiff1d(
                roots[group_idx[: len(build_side)][match_mask]], probe_root
            )
            roots[np.isin(roots, other_roots)] = probe_root
            yield from ((int(probe_root), root) for root in other_roots.tolist())


def _assign_lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, id, centrality)`` for shared buckets. Centrality is the total size of a document's buckets."""
    entries = sketches.select("id", explode("buckets").alias("bucket"))
    shared_buckets = MaterializedTable.of(
        entries.groupBy("bucket").agg(count("*").alias("n")).filter("n > 1")
    )
    members = shared_buckets.attach(entries, ["bucket"], "inner", spread_by=["id"])
    return materialize(
        members.select(
            "bucket",
            "id",
            F.sum("n").over(Window.partitionBy("id")).alias("centrality"),
        )
    )


def _link_to_bucket_centres(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified ``(node, neighbour, tag)`` links. The neighbour is a bucket centre and the tag its centrality."""
    centres = MaterializedTable.of(
        members.groupBy("bucket").agg(F.max(array("centrality", "id")).alias("top"))
    )
    non_centres = centres.attach(members, ["bucket"], spread_by=["id"]).filter(
        "id != top[1]"
    )
    tile_members = non_centres.selectExpr(
        "top[1] AS key", "explode(array(id, top[1])) AS id", "top[0] AS tag"
    ).distinct()
    tile_members = tile_members.withColumn("is_guest", col("id") != col("key"))
    columns = ["node", "neighbour", "tag"]
    return materialize(
        compare_in_tiles(
            tile_members, texts, likeness.from_texts, likeness.confirmed, columns
        )
    )


def _assign_provisional_groups(links: DataFrame) -> MaterializedTable:
    """Return ``(id, group)``, where the group is the most central document within two hops, so groups are connected."""
    most_central = F.max(array("tag", "neighbour"))[1]
    parents = MaterializedTable.of(
        links.groupBy(col("node").alias("via")).agg(most_central.alias("next"))
    )
    two_hop_paths = parents.attach(
        parents.table.toDF("id", "via"), ["via"], spread_by=["id"]
    )
    return MaterializedTable.of(
        two_hop_paths.select("id", coalesce("next", "via").alias("group"))
    )


def _find_unresolved_members(
    members: DataFrame, groups: MaterializedTable
) -> DataFrame:
    """Return members of multi-group buckets, with their ``group`` and the bucket's ``largest`` and ``outsiders``."""
    with_groups = groups.attach(members, ["id"], spread_by=["bucket"]).withColumn(
        "group", coalesce("group", "id")
    )
    group_sizes = with_groups.groupBy("bucket", "group").agg(
        count("*").alias("n"), expr("bool_or(NOT is_early) AS has_late")
    )
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(array("n", "group"))[1].alias("largest"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        bool_or("has_late").alias("has_late"),
    )
    return materialize(
        MaterializedTable.of(bucket_stats.filter("outsiders > 0")).attach(
            with_groups, ["bucket"], "inner", spread_by=["id"]
        )
    )


def _split_oversized_buckets(
    unresolved: DataFrame,
    groups: MaterializedTable,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    oversized_ids = MaterializedTable.of(
        unresolved.filter(col("outsiders") > CROWD).select("id").distinct()
    )
    if not oversized_ids.row_count:
        return unresolved
    oversized_texts = oversized_ids.attach(
        texts, ["id"], "left_semi", spread_by=["payload"]
    )
    prefix_members = _find_unresolved_members(
        assign_prefix_buckets(
            oversized_texts, likeness.shingle_words, likeness.min_percent
        ),
        groups,
    )
    # The prefix filter covers every pair of these documents, so an LSH bucket is needed only if it has other members.
    retained_buckets = MaterializedTable.of(
        oversized_ids.attach(unresolved, ["id"], "left_anti", spread_by=["bucket"])
        .select("bucket")
        .distinct()
    )
    return retained_buckets.attach(
        unresolved, ["bucket"], "left_semi", spread_by=["id"]
    ).unionByName(prefix_members)


def _find_cross_group_links(
    members: DataFrame,
    groups: MaterializedTable,
    sketches: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return verified links between different groups that share a bucket.

    Only pairs with an ``is_early`` member and a member outside the largest group need comparing. Members
    outside the largest group therefore probe the bucket's early members and, under a second key, those
    that are early also probe the late members of the largest group.
    """
    unresolved = _find_unresolved_members(
        members.selectExpr("bucket", "id", "true AS is_early"), groups
    )
    roles_expr = """inline(array_compact(array(
        IF(is_early, struct(bucket AS key, false AS is_guest), NULL),
        IF(group != largest, struct(bucket AS key, true AS is_guest), NULL),
        IF(NOT is_early AND group = largest, struct(~bucket AS key, false AS is_guest), NULL),
        IF(is_early AND group != largest AND has_late, struct(~bucket AS key, true AS is_guest), NULL))))"""
    tile_members = _split_oversized_buckets(
        unresolved, groups, texts, likeness
    ).selectExpr("id", "group AS tag", roles_expr)
    payloads = sketches.select("id", col("sketch").alias("payload"))
    columns = ["bucket", "id", "tag", "role"]
    candidates = materialize(
        compare_in_tiles(
            tile_members, payloads, likeness.from_sketches, likeness.suspects, columns
        )
    )

    # The same candidates collide in many bands, so merge buckets with the same minimum candidate id and verify once.
    merge_keys = MaterializedTable.of(
        candidates.groupBy("bucket").agg(F.min("id").alias("key"))
    )
    keyed_candidates = merge_keys.attach(candidates, ["bucket"], spread_by=["id"])
    tile_members = keyed_candidates.selectExpr(
        "key", "id", "tag", "role = 1 AS is_guest"
    ).distinct()
    return compare_in_tiles(
        tile_members,
        texts,
        likeness.from_texts,
        likeness.bridges,
        ["node", "neighbour"],
    )


def find_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one ``kept``.
    A text that is null or has no words has no shingles and is never linked. A row with a null id is not
    linked either; it has a null component and is kept. Rows that share an id are one document, which can
    link through any of its texts. Other columns are ignored, and empty input gives empty output. A very
    long text is shingled in one pass, using about 30 times its size in memory.
    """
    corpus = documents.select(
        col(quote(id_column)).cast("bigint").alias("id"),
        col(quote(text)).alias("payload"),
    )
    sketch_schema = (
        "n_shingles bigint, digest binary, sketch binary, buckets array<bigint>"
    )
    sketched = add_arrow_columns(
        corpus, col("payload").cast("string"), likeness.describe, sketch_schema
    ).drop("payload")
    sketched = materialize(sketched.withColumn("row", monotonically_increasing_id()))
    linkable = sketched.filter("n_shingles > 0 AND id IS NOT NULL")

    digest_groups = linkable.groupBy("digest").agg(
        F.min(struct("id", "row")).alias("first"), count("*").alias("n")
    )
    with_representative = MaterializedTable.of(
        digest_groups.filter("n > 1").drop("n")
    ).attach(linkable, ["digest"], spread_by=["row"])
    sketches = with_representative.filter("first IS NULL OR first.row = row")
    members = _assign_lsh_buckets(sketches)
    candidates = MaterializedTable.of(members.select("id").distinct())
    texts = materialize(
        candidates.attach(corpus, ["id"], "left_semi", spread_by=["payload"]).distinct()
    )
    centre_links = _link_to_bucket_centres(members, texts, likeness)
    cross_group_links = _find_cross_group_links(
        members, _assign_provisional_groups(centre_links), sketches, texts, likeness
    )

    links = (
        centre_links.drop("tag")
        .union(cross_group_links)
        .union(with_representative.filter("first.id < id").select("id", "first.id"))
    )
    components = MaterializedTable.of(
        connected_components(links).toDF("id", "component")
    )
    return components.attach(sketched, ["id"], spread_by=["digest"]).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component, id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the original rows of the documents that :func:`find_near_duplicates` keeps.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    dedup_results = find_near_duplicates(documents, likeness, id_column, text).filter(
        "doc_id IS NOT NULL"
    )
    key_col, kept_col = (
        unique_column_name(base_name, documents.columns)
        for base_name in ("_document_id", "_is_kept")
    )
    id_counts = dedup_results.groupBy("doc_id", "kept").agg(count("*").alias("n"))
    duplicate_ids = MaterializedTable.of(
        id_counts.filter("NOT kept OR n > 1").drop("n").toDF(key_col, kept_col)
    )
    keyed = documents.withColumn(key_col, col(quote(id_column)).cast("bigint"))
    flagged = duplicate_ids.attach(keyed, [key_col], spread_by=[text])
    unique_rows = flagged.filter(isnull(kept_col)).drop(key_col, kept_col)
    if duplicate_ids.table.filter(kept_col).isEmpty():
        return unique_rows
    first_row = min_by(
        struct(*map(quote, documents.columns)), struct(quote(text))
    ).alias("row")
    return unique_rows.union(
        flagged.filter(kept_col).groupBy(key_col).agg(first_row).select("row.*")
    )
