"""The lexicon scorer against a plain-Python statement of the same rules.

The Python version below walks each text token by token, exactly as the
rules read: split, trim, look up, then caps, degree words, negation and the
contrast word, the punctuation emphasis, the compound and the parts.  Spark
must agree with it on made-up edge cases and on every valid post of a table.
"""

import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodlens.functions.scoring import KIND_CODES, Rules
from moodlens.operators.lexicon import LexiconError, entry_lookup, lexicon_scorer
from moodlens.plans import message_jobs

TRIM = ".,;:!?'\"-"


def half_up(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def sign(x: float) -> float:
    return (x > 0) - (x < 0)


def brute_valences(text, lexicon, kinds, r=Rules()):
    words = [w.strip(TRIM) for w in re.split(r"\s+", text)]
    words = [w for w in words if w]
    info = [(w == w.upper() and w != w.lower(), kinds.get(w.lower(), 0), lexicon.get(w.lower(), 0.0)) for w in words]
    has_lower = any(c.islower() for c in text)
    contrast = next((i for i, (_, k, _) in enumerate(info) if k == 4), -1)
    out = []
    for i, (caps, k, v) in enumerate(info):
        if k in (1, 2) or v == 0:
            out.append(0.0)
            continue
        if caps and has_lower:
            v += sign(v) * r.caps_boost
        for back, decay in zip((1, 2, 3), r.degree_decay):
            kb = info[i - back][1] if i - back >= 0 else 0
            if kb == 1:
                v += sign(v) * r.degree_step * decay
            elif kb == 2:
                v -= sign(v) * r.degree_step * decay
        for back in (1, 2, 3):
            if i - back >= 0 and info[i - back][1] == 3:
                v *= r.negation_factor
        if contrast >= 0 and i < contrast:
            v *= r.before_contrast
        elif contrast >= 0 and i > contrast:
            v *= r.after_contrast
        out.append(v)
    return out


def brute_score(text, lexicon, kinds, r=Rules()):
    """(compound, pos, neg, neu) of ``text`` by the rules, or Nones for null text."""
    if text is None:
        return (None, None, None, None)
    vals = brute_valences(text, lexicon, kinds, r)
    total = half_up(math.fsum(vals), 6)
    bangs = min(text.count("!"), r.exclaim_max)
    qs = text.count("?")
    amount = bangs * r.exclaim_step + (r.question_cap if qs > 3 else qs * r.question_step if qs > 1 else 0.0)
    e = total + sign(total) * amount
    compound = half_up(e / math.sqrt(e * e + r.alpha), 4)
    pm = sum(v + 1 for v in vals if v > 0)
    nm = sum(1 - v for v in vals if v < 0)
    um = float(sum(1 for v in vals if v == 0))
    pm, nm = (pm + amount if pm > nm else pm), (nm + amount if nm > pm else nm)
    tot = pm + nm + um
    parts = tuple(0.0 if tot == 0 else half_up(m / tot, 3) for m in (pm, nm, um))
    return (compound,) + parts


def label_of(compound):
    if compound is None:
        return "error"
    return "positive" if compound >= 0.05 else "negative" if compound <= -0.05 else "neutral"


# A made-up lexicon and modifier table for the edge cases below.
TINY_LEXICON = [("good", 1.9), ("bad", -2.5), ("love", 3.2), ("meh", -0.3), ("Great", 3.1), (":)", 2.0)]
TINY_MODIFIERS = [("very", "booster"), ("slightly", "dampener"), ("not", "negator"), ("never", "negator"), ("but", "contrast")]

# Made-up texts covering every rule and the odd shapes a topic can carry.
ODD_TEXTS = [
    None,
    "",
    "   ",
    "good",
    "GOOD movie",
    "GOOD MOVIE",
    "very good",
    "very very very good",
    "slightly good",
    "slightly meh",
    "not good",
    "not not good",
    "never very bad",
    "good but bad",
    "bad but good but good",
    "but good",
    "good!!!",
    "good!!!!!!",
    "bad??",
    "bad????",
    "!!!",
    "#good #bad",
    "Great great",
    "'good', \"bad\" -love-",
    "good bad",
    "love :) :(",
    "very",
    "ÉTÉ good",
]


@pytest.fixture(scope="module")
def tiny_scorer(spark):
    lex = spark.createDataFrame(TINY_LEXICON, "token string, valence double")
    mods = spark.createDataFrame(TINY_MODIFIERS, "token string, kind string")
    return lexicon_scorer(lex, mods)


def test_edge_cases_match_the_rules(spark, tiny_scorer):
    lexicon = {t: v for t, v in TINY_LEXICON}
    kinds = {t: KIND_CODES[k] for t, k in TINY_MODIFIERS}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "i int, text string")
    got = {r["i"]: r for r in tiny_scorer.with_scores(df, "text", components=True).collect()}
    for i, text in enumerate(ODD_TEXTS):
        want = brute_score(text, lexicon, kinds)
        row = got[i]
        assert (row["compound"], row["pos"], row["neg"], row["neu"]) == want, text


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_post_of_a_table_matches_the_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lex = pd.read_parquet(os.path.join(data_dir, "lexicon_terms.parquet"))
    mods = pd.read_parquet(os.path.join(data_dir, "modifier_terms.parquet"))
    lexicon = {t: float(v) for t, v in zip(lex.token, lex.valence) if t and -4 <= v <= 4}
    kinds = {t: KIND_CODES[k.lower()] for t, k in zip(mods.token, mods.kind) if t and k and k.lower() in KIND_CODES}
    texts = {(r["partition"], r["offset"]): r["text"] for r in message_jobs.decode_posts(spark, data_dir).collect()}
    scored = message_jobs.score_components(spark, data_dir).collect()
    labelled = {(r["partition"], r["offset"]): r for r in message_jobs.label_posts(spark, data_dir).collect()}
    assert len(scored) == len(texts) == len(labelled)
    for r in scored:
        key = (r["partition"], r["offset"])
        want = brute_score(texts[key], lexicon, kinds)
        assert (r["compound"], r["pos"], r["neg"], r["neu"]) == want, texts[key]
        assert labelled[key]["compound"] == want[0]
        assert labelled[key]["sentiment"] == label_of(want[0])


def test_scores_do_not_depend_on_partitioning(spark, small):
    one = message_jobs.label_posts(spark, small).coalesce(1)
    many = message_jobs.label_posts(spark, small).repartition(16, "id")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_a_repeated_lexicon_token_is_refused(spark):
    lex = spark.createDataFrame([("good", 1.9), ("good", 2.0)], "token string, valence double")
    mods = spark.createDataFrame(TINY_MODIFIERS, "token string, kind string")
    with pytest.raises(LexiconError, match="good"):
        lexicon_scorer(lex, mods)


def test_a_repeated_modifier_is_refused(spark):
    lex = spark.createDataFrame(TINY_LEXICON, "token string, valence double")
    mods = spark.createDataFrame([("not", "negator"), ("not", "booster")], "token string, kind string")
    with pytest.raises(LexiconError, match="not"):
        lexicon_scorer(lex, mods)


def test_a_lexicon_beyond_the_embedding_bound_is_refused(spark):
    lex = spark.createDataFrame(TINY_LEXICON, "token string, valence double")
    mods = spark.createDataFrame(TINY_MODIFIERS, "token string, kind string")
    with pytest.raises(LexiconError, match="too large"):
        entry_lookup(lex, mods, max_terms=3)


def test_out_of_range_valences_are_ignored(spark, tiny_scorer):
    lex = spark.createDataFrame([("good", 1.9), ("huge", 9.0), ("nan", float("nan"))], "token string, valence double")
    mods = spark.createDataFrame(TINY_MODIFIERS, "token string, kind string")
    df = spark.createDataFrame([("huge nan good",)], "text string")
    row = lexicon_scorer(lex, mods).with_scores(df, "text").select(F.col("compound")).first()
    assert row["compound"] == brute_score("huge nan good", {"good": 1.9}, {})[0]
