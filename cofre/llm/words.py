"""Tokenize batches of texts into integer word IDs for counting and comparison in NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cofre.llm.workers import expand_run_lengths, lengths_to_offsets

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, with one code per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace, in text order.

    A window is an n-gram of ``width`` words. A shorter text has a single window containing all of
    its words, and a text without words has no windows.

    Attributes:
        vocabulary: The distinct words.
        ids: The vocabulary index of each word.
        owners: The index of the text that each word belongs to.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts``, which must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.counts)])

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of windows in each text."""
        return np.maximum(self.counts - width + 1, self.counts > 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the index of the first word of each window."""
        text_indices, positions = expand_run_lengths(self.window_counts(width))
        return lengths_to_offsets(self.counts)[text_indices] + positions

    def window_ids(self, width: int) -> np.ndarray:
        """Return a batch-local ID per window. IDs are equal if and only if the windows are."""
        base = len(self.vocabulary) + 1
        codes, *remaining_columns = self._window_columns(width)
        for column in remaining_columns:
            if codes.max(initial=0) >= 2**62 // base:
                codes = factorize(codes)
            codes = codes * base + column
        return factorize(codes)

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of each window that is stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.array(
            [*map(xxhash.xxh3_64_intdigest, word_bytes), 0], np.uint64
        )
        hashes = np.uint64(0)
        for column in self._window_columns(width):
            hashes = hash_uint64(hashes + word_hashes[column])
        return hashes

    def window_sets(self, width: int, values: np.ndarray) -> list[np.ndarray]:
        """Deduplicate per-window values within each text."""
        offsets = lengths_to_offsets(self.window_counts(width))
        sorted_runs = (
            np.sort(values[start:stop]) for start, stop in zip(offsets, offsets[1:])
        )
        return [
            np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]])
            for run in sorted_runs
        ]

    def _window_columns(self, width: int) -> Iterator[np.ndarray]:
        """Yield the word IDs at each window position, padded with ``len(vocabulary)``."""
        starts = self.window_starts(width)
        lengths = self.counts[self.owners[starts]]
        for offset in range(width):
            word_ids = self.ids.take(starts + offset, mode="clip")
            yield np.where(offset < lengths, word_ids, np.int64(len(self.vocabulary)))
