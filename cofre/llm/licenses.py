"""Detect license text in documents, using only DataFrame functions.

A license is a small part of its document, so documents are scanned in overlapping windows. Each
window's MinHash bands retrieve candidate templates, and a candidate matches if enough of its
shingles occur in the window.

Shingles that appear in no template are filtered out first. This cannot reduce containment, removes
almost all ordinary text before the shuffle, and gives a lower bound on the Jaccard similarity of a
matching window and its template. The number of bands is derived from that bound.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.llm.corpus import select_id_and_text, read_documents
from cofre.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from cofre.operators.skew import join_null_safe
from cofre.runtime import ScratchSpace, stash

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
# Window width in strides. Any passage at least one stride shorter fits entirely in some window.
WINDOW_STRIDES = 3
# Maximum ratio of passage length to template length that is guaranteed to fit in one window.
MAX_STRETCH = 1.25
# All broadcast data is derived from the templates; these limits cap it at a few tens of MB.
MAX_TEMPLATES = 2_000
MAX_TEMPLATE_CHARS = 4_000_000

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_percent: int = 80,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses`` and supporting ``matches``.

    Words are case-insensitive runs of letters and digits. Each match holds the ``license``, the
    fraction of the template's shingles found (``containment``), and the zero-based ``first_word``
    and ``last_word`` of the passage. Each template is reported at most once, preferring the highest
    containment, then the shortest span, then the earliest position. If different licenses match the
    same passage, only the best match is kept, including ties.

    Texts are scanned without truncation, and null or empty texts have no matches. Duplicate rows
    each get a result, empty input produces empty output, and other columns are ignored.

    Args:
        templates: Templates to search for. Those shorter than three words never match.
        min_percent: Minimum containment for a match, as a percentage from 50 to 100.
        miss_probability: Maximum probability that LSH banding misses a worst-case match.
    """
    if not 0 < len(templates) <= MAX_TEMPLATES:
        raise ValueError(f"There must be 1 to {MAX_TEMPLATES} templates")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates may have at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    if not (50 <= min_percent <= 100 and 0 < miss_probability < 1):
        raise ValueError(
            "min_percent must be 50 to 100, and miss_probability between 0 and 1"
        )
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        index = build_template_index(
            docs.sparkSession, templates, min_percent, miss_probability
        )
        index = scratch.stash(index)
        doc_matches = stash(
            _select_best_matches(
                _match_templates(_find_candidate_windows(texts, index), index)
            )
        )
    matches = F.coalesce("matches", F.array())
    return join_null_safe(
        texts.drop("text"), doc_matches, _DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
        matches.alias("matches"),
    )


def build_template_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    min_percent: int,
    miss_probability: float,
) -> DataFrame:
    """Index each template's ``shingles``, match threshold (``needed``) and size class settings.

    Templates of similar length share a ``stride`` and therefore the same windows. A window's
    distinct shingle count is bounded by both its width and its size class's vocabulary, which gives
    a lower bound (``least_similarity``) on the similarity of any match. ``bands`` is chosen so that
    a match at this bound collides with probability at least ``1 - miss_probability``.
    """
    template_rows = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit([list(template) for template in templates])).alias(
            "template", "fields"
        )
    )
    texts = template_rows.select(
        "template",
        F.col("fields")[0].alias("license"),
        F.col("fields")[1].alias("text"),
    )
    stride = F.pow(2, F.ceil(F.log2(F.count("*") * MAX_STRETCH / (WINDOW_STRIDES - 1))))
    template_shingles = (
        _explode_shingles(texts)
        .groupBy("template", "license")
        .agg(
            F.collect_set("shingle").alias("shingles"),
            stride.cast("int").alias("stride"),
        )
        .withColumn("needed", F.ceil(F.size("shingles") * min_percent / 100))
    )
    vocab_size = F.size(F.array_distinct(F.flatten(F.collect_list("shingles"))))
    max_hits = F.least(vocab_size, WINDOW_STRIDES * F.col("stride"))
    lower_bounds = F.transform(
        F.collect_list(F.struct("needed", F.size("shingles").alias("size"))),
        lambda template: template["needed"]
        / (max_hits + template["size"] - template["needed"]),
    )
    size_classes = template_shingles.groupBy("stride").agg(
        F.min("needed").alias("fewest_needed"),
        F.array_min(lower_bounds).alias("least_similarity"),
    )
    log_band_miss_prob = F.log1p(-F.pow("least_similarity", ROWS_PER_BAND))
    bands = F.coalesce(
        F.ceil(math.log(miss_probability) / log_band_miss_prob), F.lit(1)
    )
    return template_shingles.join(
        F.broadcast(size_classes.withColumn("bands", bands)), "stride"
    )


def _explode_shingles(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``shingle``, with its starting word offset as ``place``."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    fields = [f"word_{offset}" for offset in range(SHINGLE_WORDS)]
    shifted = (
        F.slice("words", n, F.size("words")).alias(name)
        for n, name in enumerate(fields, 1)
    )
    other_cols = [name for name in texts.columns if name != "text"]
    ngrams = texts.withColumn("words", words).select(
        *other_cols, F.posexplode(F.arrays_zip(*shifted)).alias("place", "run")
    )
    shingle = F.concat_ws(" ", *(F.col("run")[name] for name in fields))
    complete_ngrams = ngrams.where(F.col("run")[fields[-1]].isNotNull())
    return complete_ngrams.select(*other_cols, "place", shingle.alias("shingle"))


def _find_candidate_windows(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return windows with enough template shingles (``hits``) for a match to be possible."""
    config_cols = ["stride", "bands", "fewest_needed"]
    vocabulary = index.select(
        F.explode("shingles").alias("shingle"), *config_cols
    ).distinct()
    last_window = F.expr("place div stride")
    window_ids = F.sequence(
        F.greatest(last_window - WINDOW_STRIDES + 1, F.lit(0)), last_window
    )
    return (
        _explode_shingles(texts)
        .join(F.broadcast(vocabulary), "shingle")
        .withColumn("window", F.explode(window_ids))
        .groupBy(*_DOCUMENT_KEY, *config_cols, "window")
        .agg(F.sort_array(F.collect_set(F.struct("place", "shingle"))).alias("hits"))
        .where(F.size(F.array_distinct("hits.shingle")) >= F.col("fewest_needed"))
    )


def _with_band_keys(df: DataFrame, shingles_col: str) -> DataFrame:
    """Explode each row into one row per MinHash band of its shingles, keyed by ``band_key``."""

    def band_key(band: Column) -> Column:
        def minhash(row: int) -> Column:
            return F.array_min(
                F.transform("hashes", lambda h: F.xxhash64(h, band, F.lit(row)))
            )

        return F.xxhash64("stride", band, *map(minhash, range(ROWS_PER_BAND)))

    hashed = df.withColumn(
        "hashes", F.transform(shingles_col, lambda shingle: F.xxhash64(shingle))
    )
    keys = F.transform(F.sequence(F.lit(1), "bands"), band_key)
    return hashed.withColumn("band_key", F.explode(keys))


def _match_templates(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Join windows to templates on band key and keep pairs that meet the containment threshold."""
    buckets = _with_band_keys(index, "shingles").select("band_key", "template")
    collisions = _with_band_keys(windows, "hits.shingle").join(
        F.broadcast(buckets), "band_key"
    )
    candidates = collisions.select(*_DOCUMENT_KEY, "template", "hits").distinct()
    templates = index.select("template", "license", "shingles", "needed")
    shared_count = F.size(F.array_intersect("shingles", "hits.shingle"))
    positions = F.filter(
        "hits", lambda hit: F.array_contains("shingles", hit["shingle"])
    )["place"]
    return (
        candidates.join(F.broadcast(templates), "template")
        .where(shared_count >= F.col("needed"))
        .select(
            *_DOCUMENT_KEY,
            "template",
            F.array_min(positions).alias("first_word"),
            (F.array_max(positions) + SHINGLE_WORDS - 1).alias("last_word"),
            "license",
            (shared_count / F.size("shingles")).alias("containment"),
        )
    )


def _select_best_matches(verified: DataFrame) -> DataFrame:
    """Collect each document's best match per template into ``matches``.

    A match is dropped if a higher-scoring match for another license overlaps more than half of it.
    """

    def span(match: Column) -> Column:
        return match["last_word"] - match["first_word"]

    def score(match: Column) -> Column:
        return F.array(match["containment"], span(match))

    def supersedes(other: Column, match: Column) -> Column:
        overlap_start = F.greatest(other["first_word"], match["first_word"])
        overlap = F.least(other["last_word"], match["last_word"]) - overlap_start
        is_conflict = (other["license"] != match["license"]) & (
            2 * overlap > span(match)
        )
        return is_conflict & (score(other) > score(match))

    match = F.struct("first_word", "last_word", "license", "containment")
    best = F.min_by(match, F.struct(-F.col("containment"), span(match), "first_word"))
    per_template = verified.groupBy(*_DOCUMENT_KEY, "template").agg(best.alias("match"))
    per_doc = per_template.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("match")).alias("all")
    )
    retained = F.filter(
        "all", lambda match: ~F.exists("all", lambda other: supersedes(other, match))
    )
    return per_doc.select(*_DOCUMENT_KEY, retained.alias("matches"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses, to help decide whether it can be used for training."""
    return scan_licenses(read_documents(spark, data_dir))
