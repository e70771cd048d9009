"""Tokenize Arrow batches of text with a ``tokenizers`` or SentencePiece file.

In most tokenizers, a token never spans a word and the whitespace after it, so texts can be split at
the end of any word without changing their token ids. This bounds memory use for long texts and
allows repeated words to be cached per worker, so the library only has to encode cache misses.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from cofre.llm.workers import BATCH_BYTES, slice_by_bytes, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_BYTES = 2**21

# Keep calls small: the libraries return Python objects that take hundreds of bytes per token.
_BYTES_PER_CALL = 2**16
_MAX_WHITESPACE_CODE_POINT = 0x3000
# Words that the byte-level pre-tokenizer never splits, and punctuation that always ends them.
_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_CLAUSE_PUNCTUATION = b".,!?"

# Finds the UTF-8 byte offsets at which a text can be split without changing its token ids.
BoundaryFinder = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class VocabularyFile:
    """A tokenizer file, read on the driver so that executors do not need a local copy."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str) -> "VocabularyFile":
        """Read a tokenizer file, resolving relative paths against ``TOKENIZER_DIR`` if set."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        return cls(file.suffix, file.read_bytes())


class BatchTokenizer:
    """A caching tokenizer that matches the library's full-text ids, without added special tokens.

    Args:
        encode: The library's batch encoding function.
        find_boundaries: Finds safe split points; if omitted, texts are encoded whole.
        prefix: The prefix that the library would prepend to a non-empty text.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        find_boundaries: BoundaryFinder | None = None,
        prefix: str = "",
    ):
        self._encode = encode
        self._find_cuts = find_boundaries
        self._prefix = prefix
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.int32()))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count without concatenating the token ids."""
        chunks, text_offsets = self._chunks(texts)
        counts = [
            pc.list_value_length(ids).take(indices)
            for ids, indices in self._looked_up(chunks)
        ]
        return np.diff(
            lengths_to_offsets(pa.chunked_array(counts, pa.int64()).to_numpy())[
                text_offsets
            ]
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and the token count of each text."""
        chunks, text_offsets = self._chunks(texts)
        id_batches = [ids.take(indices) for ids, indices in self._looked_up(chunks)]
        id_lists = pa.concat_arrays([self._known_ids[:0], *id_batches])
        return id_lists.values.to_numpy(), np.diff(
            id_lists.offsets.to_numpy()[text_offsets]
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at safe boundaries; return the chunks and each text's first chunk index."""
        if self._prefix:
            prefixed = pc.utf8_replace_slice(texts, 0, 0, self._prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        texts = pa.concat_arrays([texts.cast(pa.large_string())])
        _, offsets, content = texts.buffers()
        starts = np.frombuffer(offsets, np.int64, len(texts) + 1)
        is_boundary = np.zeros(starts[-1] + 1, bool)
        is_boundary[starts] = True
        if self._find_cuts:
            is_boundary[
                self._find_cuts(np.frombuffer(content, np.uint8, starts[-1]))
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), content
        )
        return chunks, np.searchsorted(boundaries, starts)

    def _looked_up(self, chunks: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Batch chunks by byte size; yield a table of id lists and each chunk's index into it."""
        for batch_slice in slice_by_bytes(chunks, BATCH_BYTES):
            n_cached = len(self._known)
            dict_encoded = pa.concat_arrays(
                [self._known, chunks[batch_slice]]
            ).dictionary_encode()
            ids = pa.concat_arrays(
                [self._known_ids, *self._encoded(dict_encoded.dictionary[n_cached:])]
            )
            # Frequent words tend to appear early, so cache the first words seen.
            cache_slice = next(
                slice_by_bytes(dict_encoded.dictionary, REMEMBERED_BYTES)
            )
            self._known, self._known_ids = (
                dict_encoded.dictionary[cache_slice],
                ids[cache_slice],
            )
            yield ids, dict_encoded.indices[n_cached:]

    def _encoded(self, chunks: pa.Array) -> Iterator[pa.Array]:
        for batch_slice in slice_by_bytes(chunks, _BYTES_PER_CALL):
            strings = chunks[batch_slice].to_numpy(zero_copy_only=False).tolist()
            yield pa.array(self._encode(strings), self._known_ids.type)


@lru_cache(maxsize=2)
def load_tokenizer(file: VocabularyFile) -> BatchTokenizer:
    """Load a tokenizer from a ``.json`` or ``.model`` file, cached per Python worker."""
    loaders = {".json": _load_json, ".model": _load_sentencepiece}
    if file.suffix not in loaders:
        raise ValueError(
            f"A tokenizer file ends in .json or .model, not in {file.suffix!r}"
        )
    return loaders[file.suffix](file.content)


def _load_json(content: bytes) -> BatchTokenizer:
    """Load a ``tokenizers`` file; split texts only where known to be safe (plain byte-level BPE)."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_chunks(chunks: list[str]) -> list[list[int]]:
        """Encode chunks; plain words need no pre-tokenization and go directly to the BPE model."""
        apply_bpe = tokenizer.model.tokenize
        is_plain = list(map(_PLAIN_WORD.fullmatch, chunks))
        fallback_ids = iter(
            encode([chunk for chunk, plain in zip(chunks, is_plain) if not plain])
        )
        return [
            (
                [token.id for token in apply_bpe(chunk.replace(" ", "Ġ"))]
                if plain
                else next(fallback_ids)
            )
            for chunk, plain in zip(chunks, is_plain)
        ]

    if _is_plain_byte_level(json.loads(content)):
        return BatchTokenizer(encode_chunks, _find_byte_level_boundaries)
    return BatchTokenizer(encode)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether only the byte-level regex and added tokens like ``<|x|>`` split texts."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _load_sentencepiece(content: bytes) -> BatchTokenizer:
    """Load a SentencePiece model.

    Splitting before spaces is safe if texts are not normalized and no piece spans two words.
    """
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = map(tokenizer.id_to_piece, range(tokenizer.vocab_size()))

    def encode(texts: list[str]) -> list[list[int]]:
        return tokenizer.encode(texts, num_threads=1)

    def encode_chunks(chunks: list[str]) -> list[list[int]]:
        """Encode each chunk without its leading space, which SentencePiece adds back."""
        return [
            ids or [tokenizer.piece_to_id("▁")]
            for ids in encode([c[1:] for c in chunks])
        ]

    if tokenizer.normalize(" a  ﬁ ") != "▁▁a▁▁ﬁ▁" or any(
        "▁" in p.lstrip("▁") for p in pieces
    ):
        return BatchTokenizer(encode)
    return BatchTokenizer(
        encode_chunks, lambda content: _find_word_ends(content, b" "), prefix=" "
    )


def _find_byte_level_boundaries(content: np.ndarray) -> np.ndarray:
    """Find offsets of word ends, punctuation after a letter, and letters after a single newline."""
    word_ends = _find_word_ends(content, b" \n")
    punct_offsets = _find_byte_positions(content[1:], _CLAUSE_PUNCTUATION) + 1
    line_starts = word_ends[content[word_ends] == ord("\n")] + 1
    after_letter = punct_offsets[_is_letter(content[punct_offsets - 1])]
    before_letter = line_starts[_is_letter(content.take(line_starts, mode="clip"))]
    return np.concatenate([word_ends, after_letter, before_letter])


def _find_word_ends(content: np.ndarray, separators: bytes) -> np.ndarray:
    """Find the offsets of separators that follow a non-whitespace character."""
    offsets = _find_byte_positions(content[2:], separators) + 2
    return offsets[
        ~_build_whitespace_suffix_table()[content[offsets - 2], content[offsets - 1]]
    ]


def _find_byte_positions(content: np.ndarray, target_bytes: bytes) -> np.ndarray:
    return np.flatnonzero(
        reduce(np.logical_or, (content == byte for byte in target_bytes))
    )


def _is_letter(content: np.ndarray) -> np.ndarray:
    lower_case = content | 0x20
    return (lower_case >= ord("a")) & (lower_case <= ord("z"))


@lru_cache(maxsize=1)
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup of the byte pairs that may end whitespace or SentencePiece's space marker."""
    table = np.zeros((256, 256), bool)
    for character in (
        "▁",
        *filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))),
    ):
        *leading, last = character.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table
