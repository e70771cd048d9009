"""Count tokens with an Arrow UDF that returns only the counts, not the token ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.llm.corpus import read_table, text_or_empty
from cofre.llm.tokenizer import DEFAULT_TOKENIZER, VocabularyFile, load_tokenizer
from cofre.llm.workers import BATCH_BYTES, slice_by_bytes, ship_library


def count_tokens(
    docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the tokenizer library produces for the full text.

    No BOS or EOS token is added and nothing is truncated. Texts are split at safe boundaries and
    encoded in batches of equal byte size, so a long text spans several batches; no shuffle is
    needed. A null or empty text has 0 tokens, duplicate rows are each counted, empty input yields
    empty output, and an existing ``n_tokens`` column is overwritten.

    Args:
        tokenizer: Path to a ``tokenizers`` file (``.json``) or a SentencePiece file (``.model``).
    """
    vocab_file = VocabularyFile.read(tokenizer)
    ship_library(docs.sparkSession)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in slice_by_bytes(texts, batch_bytes):
            counts[batch_slice] = load_tokenizer(vocab_file).lengths(texts[batch_slice])
        return pa.array(counts)

    return docs.withColumn("n_tokens", token_count(text_or_empty()))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = DEFAULT_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
