"""Text expressions for masking and comparing names and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_name(name: Column | str) -> Column:
    """The first word and the initial of the second: ``Ana Maria Costa`` gives ``Ana M.``.

    Only ASCII white space separates words. A single word is kept, a name without words stays as
    it is, and null gives empty text. Masking a masked name changes nothing.
    """
    words = F.regexp_extract_all(name, F.lit(r"\S+"), 0)
    first_word = F.get(words, 0)
    second_word = F.get(words, 1)
    masked_name = F.concat(
        first_word, F.lit(" "), F.substring(second_word, 1, 1), F.lit(".")
    )
    return F.coalesce(masked_name, first_word, name, F.lit(""))


def fold_text(text: Column | str) -> Column:
    """Lowercase text and trim surrounding spaces, preserving accents and other whitespace."""
    return F.lower(F.trim(text))


def join_labels(conditions: dict[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in order, or null if none is."""
    labels = F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.nullif(labels, F.lit(""))
