"""Inverted multi-index (Babenko and Lempitsky, 2012) for finding neighbours above a cosine similarity threshold.

Each half of a unit vector is quantised with its own codebook of K centroids, giving a grid of K² cells from only
2K distance computations. Each vector is assigned to its nearest cell. A search uses the multi-sequence algorithm to
probe cells in order of distance, until that distance exceeds the nearest cell's by more than `slack`. The slack is
calibrated to reach the target recall for neighbours exactly at the threshold, which are the hardest to find.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import from_list_array, parent_indices, expand_ranges

_KMEANS_ITERATIONS = 10
_CALIBRATION_PAIRS = 10_000
_BATCH_SIZE = 1_000


def l2_normalise(vectors: pa.ListArray, dim: int | None = None) -> np.ndarray:
    """L2-normalise finite, non-zero vectors into a float64 matrix, padded or truncated to `dim` columns."""
    values, lengths = from_list_array(vectors)
    rows = np.zeros((len(lengths), max(lengths.max(), dim or 0)))
    rows[parent_indices(lengths), expand_ranges(np.zeros_like(lengths), lengths)] = (
        values
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True))[:, :dim]


def multi_sequence(
    first: Sequence[float], second: Sequence[float], max_sum: float
) -> Iterator[tuple[int, int]]:
    """Yield index pairs from two ascending sequences, ordered by the sum of their values, up to `max_sum`."""
    heap = [(first[0] + second[0], 0, 0)]
    while heap and heap[0][0] <= max_sum:
        _, row, column = heapq.heappop(heap)
        yield row, column
        if column == 0 and row + 1 < len(first):
            heapq.heappush(heap, (first[row + 1] + second[0], row + 1, 0))
        if column + 1 < len(second):
            heapq.heappush(heap, (first[row] + second[column + 1], row, column + 1))


@dataclass(frozen=True)
class MultiIndex:
    """An index with two codebooks and a `slack` that limits how far beyond the nearest cell a search probes."""

    codebooks: tuple[np.ndarray, ...]
    slack: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, centroids: int, threshold: float, recall: float
    ) -> "MultiIndex":
        """Train the codebooks on half of a shuffled sample of unit vectors, and calibrate the slack on the rest."""
        rng = np.random.default_rng(0)
        training = sample[: (len(sample) + 1) // 2]
        held_out = sample[len(sample) // 2 :]
        index = cls(
            tuple(
                _k_means(subvectors, centroids)
                for subvectors in np.array_split(training, 2, axis=1)
            )
        )
        required_slacks = [
            index._detours(
                rng.choice(held_out, _BATCH_SIZE),
                rng.choice(sample, _BATCH_SIZE),
                threshold,
                rng,
            )
            for _ in range(_CALIBRATION_PAIRS // _BATCH_SIZE)
        ]
        return replace(
            index,
            slack=float(
                np.quantile(
                    np.hstack(required_slacks), recall, axis=1, method="higher"
                ).max()
            ),
        )

    def _detours(
        self,
        rows: np.ndarray,
        other_rows: np.ndarray,
        similarity: float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return the slack required to find synthetic neighbours of each row at the given cosine similarity.

        Each row gets two neighbours: one towards the corresponding row of `other_rows`, and one in a random direction.
        """
        noise = rng.normal(size=rows.shape)
        required_slacks = []
        for direction in (other_rows + 1e-6 * noise, noise):
            orthogonal = (
                direction - (direction * rows).sum(axis=1, keepdims=True) * rows
            )
            orthogonal /= np.maximum(
                np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
            )
            neighbours = similarity * rows + np.sqrt(1 - similarity**2) * orthogonal
            excess_pairs = zip(self._excess(rows), self._excess(neighbours))
            required_slacks.append(
                sum(
                    query_excess[np.arange(len(rows)), neighbour_excess.argmin(axis=1)]
                    for query_excess, neighbour_excess in excess_pairs
                )
            )
        return np.array(required_slacks)

    def _excess(self, rows: np.ndarray) -> list[np.ndarray]:
        """Return, for each subspace, the squared distance to every centroid minus that to the nearest centroid."""
        distances = map(_distances, np.array_split(rows, 2, axis=1), self.codebooks)
        return [
            distance - distance.min(axis=1, keepdims=True) for distance in distances
        ]

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return the ids of the cells to probe for each vector, starting with its assigned cell."""
        dim = sum(codebook.shape[1] for codebook in self.codebooks)
        num_centroids = len(self.codebooks[1])
        cell_ids = []
        for start in range(0, len(vectors), _BATCH_SIZE):
            for first_excess, second_excess in zip(
                *self._excess(l2_normalise(vectors[start : start + _BATCH_SIZE], dim))
            ):
                rows, columns = self._within_slack(first_excess), self._within_slack(
                    second_excess
                )
                pairs = multi_sequence(
                    first_excess[rows].tolist(),
                    second_excess[columns].tolist(),
                    self.slack,
                )
                cell_ids.append(
                    [
                        rows[row] * num_centroids + columns[column]
                        for row, column in pairs
                    ]
                )
        return pa.array(cell_ids, pa.list_(pa.int64()))

    def _within_slack(self, excess: np.ndarray) -> list[int]:
        return sorted(np.flatnonzero(excess <= self.slack).tolist(), key=excess.item)


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, minus each row's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * rows @ centroids.T


def _k_means(rows: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = rows[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.array_split(rows, len(rows) // _BATCH_SIZE + 1)
        labels = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, rows)
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
