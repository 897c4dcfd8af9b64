"""Hashtag extraction, merging and normalisation as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whitespace-separated word that starts with '#'; group 1 is the rest of the
# word.  (?U) makes \s and \S Unicode-aware, so a no-break space separates.
HASHTAG_PATTERN = r"(?U)(?<!\S)#(\S*)"


def extract_hashtags(text: Column) -> Column:
    """Words of ``text`` starting with ``#``, without that one character.

    Case, order, repeats and trailing punctuation stay.  Null text gives [].
    """
    return F.coalesce(F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1), F.array().cast("array<string>"))


def merge_hashtags(text: Column, hashtags: Column) -> Column:
    """Tags found in ``text`` followed by the sent ``hashtags``; nothing deduplicated."""
    sent = F.coalesce(hashtags, F.array().cast("array<string>"))
    return F.concat(extract_hashtags(text), sent)


def normalize_tag(tag: Column) -> Column:
    """One leading ``#`` removed, then full Unicode lower case."""
    return F.lower(F.regexp_replace(tag, r"^#", ""))
