"""Lexicon and modifier tables turned into the scorer's lookups.

The lexicon is a dimension table of bounded size (a sentiment lexicon holds
thousands of entries, not billions).  It is checked, collected once and
embedded in the plan as a literal array of small maps indexed by
``crc32(token) % buckets``, so scoring needs no join and no shuffle and runs
unchanged on a stream.  ``MAX_LITERAL_TERMS`` bounds what is embedded.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import KIND_CODES, Rules, Scorer

MAX_LITERAL_TERMS = 200_000
TERMS_PER_BUCKET = 8


class LexiconError(ValueError):
    """The lexicon or modifier table fails its checks."""


def load_lexicon(lexicon: DataFrame) -> DataFrame:
    """Checked ``(token, valence)`` rows of a lexicon table.

    Keeps rows whose token is neither null nor empty and whose valence is a
    number in [-4, 4]; tokens stay exactly as stored.  A token present twice
    raises ``LexiconError`` when the result is validated (see ``validated``).
    """
    v = F.col("valence").cast("double")
    return lexicon.select(F.col("token").cast("string").alias("token"), v.alias("valence")).where(
        F.col("token").isNotNull()
        & (F.col("token") != "")
        & v.isNotNull()
        & ~F.isnan(v)
        & (v >= -4.0)
        & (v <= 4.0)
    )


def validated(terms: DataFrame, what: str = "lexicon") -> DataFrame:
    """Fails when a token appears twice; returns ``terms`` unchanged otherwise."""
    dup = terms.groupBy("token").count().where("count > 1").limit(1).collect()
    if dup:
        raise LexiconError(f"{what} token {dup[0]['token']!r} appears {dup[0]['count']} times")
    return terms


def _bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LexiconError(f"{what} has more than {limit} entries; too large to embed in the plan")
    return rows


def _bucket(token: str, buckets: int) -> int:
    return zlib.crc32(token.encode("utf-8")) % buckets


def _unique_rows(rows: list, what: str) -> list:
    """The checks of ``validated``, on rows already collected (bounded in number)."""
    seen = Counter(row["token"] for row in rows)
    for token, count in seen.items():
        if count > 1:
            raise LexiconError(f"{what} token {token!r} appears {count} times")
    return rows


def _lexicon_rows(lexicon: DataFrame, max_terms: int) -> list:
    return _unique_rows(_bounded_rows(load_lexicon(lexicon), max_terms, "lexicon"), "lexicon")


def _modifier_rows(modifiers: DataFrame, max_terms: int) -> list:
    terms = modifiers.select(F.col("token").cast("string").alias("token"), F.lower("kind").alias("kind")).where(
        F.col("token").isNotNull() & (F.col("token") != "") & F.col("kind").isin(*KIND_CODES)
    )
    return _unique_rows(_bounded_rows(terms, max_terms, "modifier table"), "modifier")


def entry_lookup(lexicon: DataFrame, modifiers: DataFrame, max_terms: int = MAX_LITERAL_TERMS, max_modifiers: int = 10_000):
    """``lower_token -> struct<v, k>`` as a Column function over one literal lookup.

    ``v`` is the token's valence (0 when the lexicon lacks it) and ``k`` its
    modifier code (booster 1, dampener 2, negator 3, contrast 4; 0 for none).
    A token in neither table gives null.  Both tables are merged into one
    bucketed map, so a token costs one hash and one short key scan.
    """
    entries: dict = {}
    for row in _lexicon_rows(lexicon, max_terms):
        entries[row["token"]] = {"v": float(row["valence"]), "k": 0}
    for row in _modifier_rows(modifiers, max_modifiers):
        entries.setdefault(row["token"], {"v": 0.0, "k": 0})["k"] = KIND_CODES[row["kind"]]
    buckets = 1
    while buckets * TERMS_PER_BUCKET < len(entries):
        buckets *= 2
    maps = [dict() for _ in range(buckets)]
    for token, entry in entries.items():
        maps[_bucket(token, buckets)][token] = entry
    literal = F.from_json(F.lit(json.dumps(maps)), "array<map<string,struct<v:double,k:int>>>")

    def lookup(token: Column) -> Column:
        idx = (F.crc32(token.cast("binary")) % buckets).cast("int")
        return F.try_element_at(F.get(literal, idx), token)

    return lookup


def lexicon_scorer(lexicon: DataFrame, modifiers: DataFrame, rules: Rules = Rules()) -> Scorer:
    """The built-in scorer over a lexicon table and a modifier table."""
    return Scorer(entry_lookup(lexicon, modifiers), rules)


def lexicon_dict(lexicon: DataFrame, max_terms: int = MAX_LITERAL_TERMS) -> dict:
    """The checked lexicon as a ``token -> valence`` dict, for models that run
    in Python workers; refuses a table of more than ``max_terms`` entries."""
    return {row["token"]: float(row["valence"]) for row in _lexicon_rows(lexicon, max_terms)}
