"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Synthetic edge cases for word splitting, case conversion and encoding.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "word",
    " padded  twice \n",
    "it's we'll 'd don't. 12.5% x.y,z!?",
    "a\nB\n\nC \nD\r\nE\n",
    "no  break 　 wide \nem\x85 next \x1c unit",
    "ÉCOLE École école İstanbul ẞ é",
    "日本語のテキスト 🙂🙂 \U0010ffff \x00 nul",
    "before  <|endoftext|>  after\n<|endoftext|>.",
    "# * $ % & | < > ###",
    "x" * 5_000,
    "same line\nsame line\n \n \nsame line\r\n" * 3,
)

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "key",
    "row",
    "node",
    "root",
    "digest",
    "host",
    "kept",
    "keep_id",
    "n_words",
    "measures",
    "chances",
    "is_toxic",
    "component_id",
    "sketch",
    "ids",
    "length",
    "offset",
    "sequence_id",
    "n_tokens",
    "words",
    "shingle",
    "place",
    "licenses",
    "part",
    "speaker",
    "shard",
    "slot",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with few repeated words."""
    rng = random.Random(seed)
    syllables = ["ba", "ko", "mi", "ru", "te", "lo", "ni", "sa", "ve", "du", "ä", "an"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with new, unique words."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names and a map type, which cannot be compared or grouped."""
    value = F.create_map(F.lit("extra"), F.lit(1))
    return df.select("*", *(value.alias(name) for name in CONFLICTING_COLUMN_NAMES))


def load_sample_texts(sample_data: Path, scale: str = "sf0.001") -> dict[int, str]:
    """Load the texts of a sample dataset, keyed by document ID."""
    table = pq.read_table(sample_data / scale / "documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the tokenizer directory."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference_tokenizer(
    texts: Iterable[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    """Encode each text with the ``tokenizers`` library, without chunking."""
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def split_words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


def compute_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """Return distinct ASCII-lowercased word shingles; fewer than ``width`` words form one shingle."""
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def find_near_duplicate_groups(
    rows: Sequence[tuple[int, str | None]], width: int
) -> list[tuple]:
    """Group near-duplicates by brute force, linking pairs with at least 80% Jaccard similarity."""
    shingles = {doc_id: compute_shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        is_match = overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )
        if is_match and right not in groups[left]:
            groups[left] |= groups[right]
            groups |= dict.fromkeys(groups[left], groups[left])
    return sorted(
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    )
