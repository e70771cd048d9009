"""Term extraction for text classification: words, and prefixes that approximate word stems."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cofre.llm.words import Words
from cofre.llm.workers import expand_run_lengths, lengths_to_offsets

PREFIX_LENGTHS = (4, 5, 6, 7)


class TermCounts(NamedTuple):
    """A sparse document-term count matrix in coordinate (COO) format, sorted by row."""

    terms: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray


def count_terms(texts: pa.Array, terms: pa.Array | None = None) -> TermCounts:
    """Count occurrences of ``terms`` in each text, defaulting to all terms found.

    A term is a lowercase alphanumeric token, such as ``idiots``, or a prefix of one, such as
    ``idiot*``. Terms are extracted once per distinct word, not once per occurrence.
    """
    words = Words.of(texts)
    word_ids, word_terms = _extract_terms(words.vocabulary)
    if terms is None:
        terms = word_terms.unique()
    term_ids = pc.index_in(word_terms, terms).fill_null(-1).to_numpy()
    word_ids = word_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    terms_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    word_positions, term_offsets = expand_run_lengths(terms_per_word[words.ids])
    columns = term_ids[np.argsort(word_ids)][
        lengths_to_offsets(terms_per_word)[words.ids[word_positions]] + term_offsets
    ]
    packed_coords, counts = np.unique(
        words.owners[word_positions] << 32 | columns, return_counts=True
    )
    return TermCounts(
        terms, packed_coords >> 32, packed_coords & 0xFFFFFFFF, counts, words.counts
    )


def _extract_terms(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract every word's terms, returning parallel arrays of vocabulary indices and terms."""
    token_lists = pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+")
    tokens = token_lists.values
    parent_indices = pc.list_parent_indices(token_lists).to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    word_ids = [parent_indices[lengths > 0]]
    terms = [tokens.filter(lengths > 0)]
    for length in PREFIX_LENGTHS:
        word_ids.append(parent_indices[lengths >= length])
        terms.append(
            pc.utf8_replace_slice(tokens.filter(lengths >= length), length, 2**31, "*")
        )
    return np.concatenate(word_ids), pa.concat_arrays(terms)
