"""Exact maximum inner product search within one tile, using coordinate pruning (Teflioudi et al., "LEMP", 2015).

An inner product is the product of two norms and a cosine. Among rows of similar norm, a score threshold
is therefore a cosine threshold, which bounds each coordinate of a row's direction to a range around the
anchor's. Each range is a slice of a sorted list, and only rows that fall in every range are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from math import ceil
from typing import NamedTuple

import numpy as np

# A bucket ends where norms drop below this fraction of its largest norm, subject to the row count limits.
LENGTH_RATIO = 0.9
MIN_BUCKET_ROWS, MAX_BUCKET_ROWS = 32, 1024
# An anchor's largest-magnitude coordinates prune the most rows.
FOCUS_COORDINATES = 5
ANCHOR_BATCH_SIZE = 512
# Scoring one gathered pair costs as much as scoring this many pairs in a matrix multiplication.
_GATHER_COST = 32
# Floating-point tolerance for cosines and coordinates, so that pruning never drops a valid row.
_TOLERANCE = 1e-7
_SENTINEL_ID = np.iinfo(np.int64).max


class LabelledVectors(NamedTuple):
    """Rows with integer-valued vectors, stored as doubles, and encoded labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray) -> LabelledVectors:
        """Return the rows at the given indices."""
        return LabelledVectors(*(column[indices] for column in self))


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norms and unit vectors. A zero vector has a zero direction."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.maximum(norms, 1)[:, None]


class FocusCoordinates(NamedTuple):
    """Each anchor's norm, its focus coordinates, and its angles to those coordinate axes."""

    lengths: np.ndarray
    coordinates: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> FocusCoordinates:
        """Select each anchor's largest-magnitude coordinates as its focus coordinates."""
        norms, directions = _norms_and_directions(vectors)
        coordinates = np.argsort(-np.abs(directions), axis=1)[
            :, :FOCUS_COORDINATES
        ].copy()
        return cls(
            norms,
            coordinates,
            np.arccos(np.take_along_axis(directions, coordinates, 1).clip(-1, 1)),
        )

    def take(self, indices: np.ndarray) -> FocusCoordinates:
        """Return the anchors at the given indices."""
        return FocusCoordinates(*(column[indices] for column in self))


class LengthBucket:
    """Rows of similar norm. The sorted lists are built lazily, only if an anchor needs them."""

    def __init__(self, rows: LabelledVectors) -> None:
        self.rows = rows
        self.lengths, self.directions = _norms_and_directions(rows.vectors)

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated sorted values of each coordinate, and each row's rank in each list.

        Values lie between -1 and 1. List ``f`` is offset by ``4 f``, so one binary search covers all lists.
        """
        by_coordinate = self.directions.T
        order = np.argsort(by_coordinate, axis=1)
        ranks = np.empty(order.shape, np.int16)
        np.put_along_axis(ranks, order, np.arange(order.shape[1]), 1)
        values = (
            np.take_along_axis(by_coordinate, order, 1)
            + 4 * np.arange(len(order))[:, None]
        )
        return values.ravel(), ranks

    def least_cosines(
        self, anchor_norms: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the minimum cosine a row needs to reach each anchor's threshold. Above 1, no row qualifies."""
        norm_products = anchor_norms * np.where(
            thresholds > 0, self.lengths.max(), self.lengths.min()
        )
        return (
            np.divide(
                thresholds,
                norm_products,
                out=np.where(thresholds > 0, np.inf, -1.0),
                where=norm_products > 0,
            )
            - _TOLERANCE
        )

    def candidates(
        self, focus: FocusCoordinates, min_cosines: np.ndarray
    ) -> np.ndarray:
        """Return a per-anchor mask of the rows within the feasible ranges of all its focus coordinates."""
        values, ranks = self._lists
        num_rows = len(self.lengths)
        max_angles = np.arccos(min_cosines.clip(-1, 1))[:, None]
        lower_bounds = np.cos(np.minimum(focus.angles + max_angles, np.pi)) - _TOLERANCE
        upper_bounds = np.cos(np.maximum(focus.angles - max_angles, 0)) + _TOLERANCE
        starts, stops = (
            (
                np.searchsorted(values, bounds + 4 * focus.coordinates)
                - num_rows * focus.coordinates
            ).astype(np.int16)
            for bounds in (lower_bounds, upper_bounds)
        )
        feasible = np.ones((len(min_cosines), num_rows), bool)
        for coordinate, start, stop in zip(
            focus.coordinates.T, starts.T, stops.T, strict=True
        ):
            constrained = np.flatnonzero(stop - start < num_rows)
            row_ranks = ranks[coordinate[constrained]]
            feasible[constrained] &= (row_ranks >= start[constrained, None]) & (
                row_ranks < stop[constrained, None]
            )
        return feasible

    def verify(
        self, anchors: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor index, row id and exact score of each candidate that meets its anchor's threshold."""
        if np.count_nonzero(candidates) * _GATHER_COST < candidates.size:
            anchor_idx, row_idx = np.nonzero(candidates)
            scores = np.einsum(
                "ij,ij->i", anchors[anchor_idx], self.rows.vectors[row_idx]
            )
            meets_threshold = scores >= thresholds[anchor_idx]
            return (
                anchor_idx[meets_threshold],
                self.rows.ids[row_idx[meets_threshold]],
                scores[meets_threshold],
            )
        scores = anchors @ self.rows.vectors.T
        anchor_idx, row_idx = np.nonzero(candidates & (scores >= thresholds[:, None]))
        return anchor_idx, self.rows.ids[row_idx], scores[anchor_idx, row_idx]


def iter_length_buckets(rows: LabelledVectors) -> Iterator[LengthBucket]:
    """Yield all rows in buckets, in descending order of norm."""
    norms = np.linalg.norm(rows.vectors, axis=1)
    order = np.argsort(-norms, stable=True)
    negated_norms, start = -norms[order], 0
    while start < len(order):
        stop = max(
            np.searchsorted(
                negated_norms, LENGTH_RATIO * negated_norms[start], "right"
            ),
            start + MIN_BUCKET_ROWS,
        )
        # Similar vectors have similar norms. A round-robin split samples every cluster early, raising the thresholds.
        indices = order[start:stop]
        num_buckets = ceil(len(indices) / MAX_BUCKET_ROWS)
        yield from (
            LengthBucket(rows.take(indices[offset::num_buckets]))
            for offset in range(num_buckets)
        )
        start = stop


class TopKTracker:
    """Tracks the top ``k`` rows in each score window of each anchor. Ties go to the smaller id.

    ``lows`` and ``highs`` have a row per anchor and a column per window. Empty slots score negative infinity.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int) -> None:
        self.lows = np.where(lows <= highs, lows, np.inf)
        self.highs = highs
        self.scores = np.full((*lows.shape, k), -np.inf)
        self.ids = np.full(self.scores.shape, _SENTINEL_ID)

    def floors(self) -> np.ndarray:
        """Return, per anchor, the minimum score that could still enter a window. It rises as the windows fill."""
        return np.maximum(self.lows, self.scores[..., -1]).min(axis=1)

    def offer(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored rows into the top-k results of their anchors' windows."""
        k = self.scores.shape[-1]
        for window in range(self.lows.shape[1]):
            top_scores = self.scores[:, window]
            top_ids = self.ids[:, window]
            kth_scores = top_scores[anchor_idx, -1]
            qualifies = (scores > kth_scores) | (
                (scores == kth_scores) & (ids < top_ids[anchor_idx, -1])
            )
            qualifies &= (scores >= self.lows[anchor_idx, window]) & (
                scores <= self.highs[anchor_idx, window]
            )
            updated_anchors = np.unique(anchor_idx[qualifies])
            all_anchors = np.concatenate(
                [anchor_idx[qualifies], updated_anchors.repeat(k)]
            )
            all_scores = np.concatenate(
                [scores[qualifies], top_scores[updated_anchors].ravel()]
            )
            all_ids = np.concatenate([ids[qualifies], top_ids[updated_anchors].ravel()])
            order = np.lexsort((all_ids, -all_scores, all_anchors))
            top_idx = order[
                np.searchsorted(all_anchors[order], updated_anchors)[:, None]
                + np.arange(k)
            ]
            top_scores[updated_anchors], top_ids[updated_anchors] = (
                all_scores[top_idx],
                all_ids[top_idx],
            )


def search(
    anchors: LabelledVectors,
    rows: LabelledVectors,
    top_k: TopKTracker,
    same_label: bool,
) -> int:
    """Fill ``top_k`` with each anchor's best matches, excluding itself, and return the number of pairs verified.

    ``same_label`` selects whether matches must share the anchor's label or differ from it.
    """
    focus = FocusCoordinates.of(anchors.vectors)
    num_verified = 0
    for bucket in iter_length_buckets(rows):
        thresholds = top_k.floors()
        min_cosines = bucket.least_cosines(focus.lengths, thresholds)
        active_anchors = np.flatnonzero(min_cosines <= 1)
        for start in range(0, len(active_anchors), ANCHOR_BATCH_SIZE):
            batch = active_anchors[start : start + ANCHOR_BATCH_SIZE]
            candidates = bucket.candidates(focus.take(batch), min_cosines[batch])
            candidates &= (
                anchors.labels[batch, None] == bucket.rows.labels
            ) == same_label
            candidates &= anchors.ids[batch, None] != bucket.rows.ids
            anchor_idx, ids, scores = bucket.verify(
                anchors.vectors[batch], candidates, thresholds[batch]
            )
            top_k.offer(batch[anchor_idx], ids, scores)
            num_verified += np.count_nonzero(candidates)
    return num_verified
