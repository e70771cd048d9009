"""MinHash bands, odd sketches and exact Jaccard comparisons for a batch of texts.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples
that two texts share cancel out in the XOR of their sketches, so its population count measures only
where they differ. That makes it most precise for high similarities, at a few bits per sample.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from cofre.llm.words import Words, hash_uint64
from cofre.llm.workers import lengths_to_offsets

# Sketch distance error, in standard deviations, allowed before a true match is filtered out.
SKETCH_TOLERANCE = 5.5
_SHINGLE_BATCH_SIZE = 256

Count = TypeVar("Count", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing. Two texts match if the Jaccard similarity of their sets is at least
    ``min_percent``. With the default bands, the probability that a pair shares no band is 3e-7 at
    exactly 80% similarity and 2e-11 at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 64
    rows_per_band: int = 7
    sketch_longs: int = 16

    @property
    def samples(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def sketch_bits(self) -> int:
        return 64 * self.sketch_longs

    @property
    def max_sketch_distance(self) -> int:
        """Maximum Hamming distance between sketches for a pair to qualify for exact comparison."""
        jaccard = self.min_percent / 100
        bits = self.sketch_bits
        expected_flips = 2 * self.samples * (1 - jaccard)
        slope = math.exp(-2 * expected_flips / bits)
        sampling_var = 4 * self.samples * jaccard * (1 - jaccard) * slope**2
        collision_var = bits / 4 * (1 - (1 + 4 * expected_flips / bits) * slope**2)
        return math.ceil(
            bits / 2 * (1 - slope)
            + SKETCH_TOLERANCE * math.sqrt(sampling_var + collision_var)
        )

    def suffices(self, overlap: Count, size: Count, other_size: Count) -> Count:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text."""
        words = Words.of(pc.ascii_lower(texts))
        return words.window_sets(
            self.shingle_words, words.window_hashes(self.shingle_words)
        )

    def summarise(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's ``n_shingles``, odd ``sketch`` and LSH ``buckets``.

        A text with no shingles gets no buckets.
        """
        sets = self.hashed_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = self._minhashes(sets)
        buckets = (
            signatures[sizes > 0]
            .reshape(-1, self.rows_per_band)
            .sum(axis=1)
            .view(np.int64)
        )
        sketch_offsets = np.arange(len(sets) + 1) * self.sketch_longs
        return {
            "n_shingles": pa.array(sizes),
            "sketch": pa.ListArray.from_arrays(
                sketch_offsets, self._folded(signatures)
            ),
            "buckets": pa.ListArray.from_arrays(
                lengths_to_offsets((sizes > 0) * self.bands), buckets
            ),
        }

    def confirm(self, texts: pa.Array, other_texts: pa.Array) -> np.ndarray:
        """Check whether the exact Jaccard similarity of each text pair meets the threshold."""
        encoded = pa.concat_arrays([texts, other_texts]).dictionary_encode()
        sets = _ExactShingleSets(encoded.dictionary, self)
        pairs = encoded.indices.to_numpy().reshape(2, -1).T
        return np.concatenate([sets.links(left, [right]) for left, right in pairs])

    def merge_groups(
        self, groups: np.ndarray, sketches: np.ndarray, texts: pa.Array
    ) -> Iterator[tuple[int, int]]:
        """Compare texts across groups and yield the fewest edges that connect matching groups."""
        groups, sketches = groups.copy(), sketches.view(np.uint64).reshape(
            len(groups), -1
        )
        sets = _ExactShingleSets(texts, self)
        max_distance = self.max_sketch_distance
        overlap_bounds = sets.shareable()
        for row in range(len(groups)):
            others = row + np.flatnonzero(groups[row:] != groups[row])
            max_overlap = np.minimum(overlap_bounds[row], overlap_bounds[others])
            others = others[sets.suffices(max_overlap, row, others)]
            candidates = others[
                np.bitwise_count(sketches[others] ^ sketches[row]).sum(axis=1)
                <= max_distance
            ]
            if len(candidates):
                matched_groups = np.unique(
                    groups[candidates[sets.links(row, candidates)]]
                )
                yield from (
                    (groups[row], other_group) for other_group in matched_groups
                )
                groups[np.isin(groups, matched_groups)] = groups[row]

    def _minhashes(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, rehashing each minimum together with its hash function id."""
        function_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = hash_uint64(function_ids).astype(np.uint32) | 1
        min_hashes = np.full((len(sets), self.samples), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets, strict=True):
            values = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = values[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(row, permuted.min(axis=0), out=row)
        return hash_uint64(function_ids << np.uint64(32) | min_hashes)

    def _folded(self, signatures: np.ndarray) -> np.ndarray:
        """Return the odd sketches (parity bitmaps) of all signatures as one flat int64 array."""
        n_rows, n_bits = len(signatures), self.sketch_bits
        positions = (signatures % n_bits).astype(np.int64) + n_bits * np.arange(n_rows)[
            :, None
        ]
        flip_counts = np.bincount(positions.ravel(), minlength=n_rows * n_bits)
        return np.packbits(flip_counts & 1).view(np.int64)


class _ExactShingleSets:
    """Shingle sets of non-blank texts, using integer ids instead of hashes to avoid collisions."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        words = Words.of(pc.ascii_lower(texts))
        shingle_ids = words.window_ids(similarity.shingle_words)
        self._sets = words.window_sets(similarity.shingle_words, shingle_ids)
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._marked = np.zeros(len(shingle_ids), bool)
        self._similarity = similarity

    def links(self, row: int, other_rows: Sequence[int]) -> np.ndarray:
        """Check whether ``row`` meets the Jaccard threshold against each of ``other_rows``."""
        self._marked[self._sets[row]] = True
        overlap = self._count(self._marked, other_rows)
        self._marked[self._sets[row]] = False
        return self.suffices(overlap, row, other_rows)

    def suffices(
        self, overlap: np.ndarray, row: int, other_rows: Sequence[int]
    ) -> np.ndarray:
        """Check whether the given overlap with each of ``other_rows`` meets the threshold."""
        return self._similarity.suffices(
            overlap, self._sizes[row], self._sizes[other_rows]
        )

    def shareable(self) -> np.ndarray:
        """Count each text's shingles that occur in another text, an upper bound on its overlap.

        This prunes texts that share only boilerplate without comparing them pairwise.
        """
        return self._count(
            np.bincount(np.concatenate(self._sets)) > 1, range(len(self._sets))
        )

    def _count(self, mask: np.ndarray, rows: Sequence[int]) -> np.ndarray:
        shingles = np.concatenate([self._sets[row] for row in rows])
        return np.add.reduceat(
            mask[shingles], lengths_to_offsets(self._sizes[rows])[:-1], dtype=np.int64
        )
