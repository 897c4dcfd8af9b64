"""Lexicon-and-rule sentiment scoring as native Spark expressions.

The model is the rule set of VADER (Hutto and Gilbert, ICWSM 2014) with the
constants below as parameters:

1. Split the text on Unicode whitespace, trim ``. , ; : ! ? ' " -`` from both
   ends of each token and drop empty tokens.  Tokens are looked up in lower
   case, so lexicon entries with capitals and ``#tags`` never match.  Unknown
   tokens and degree words (boosters, dampeners) score 0.
2. Capitals: an all-capitals token in a text that also has lower case moves
   ``caps_boost`` away from zero.
3. Degree words 1, 2 and 3 tokens earlier move the valence ``degree_step``
   times 1, 0.95 and 0.9 away from zero (booster) or towards it (dampener),
   nearest first.
4. Negation: each negator among the previous three tokens multiplies the
   valence by ``negation_factor``.
5. Contrast: valences before the first contrast word are multiplied by
   ``before_contrast``, those after it by ``after_contrast``.
6. The sum, rounded to six decimals, moves away from zero by ``exclaim_step``
   per ``!`` (up to four) and by ``question_step`` per ``?`` when there are two
   or three, or ``question_cap`` when there are more.
7. ``compound = s / sqrt(s^2 + alpha)``, rounded to four decimals.
8. Parts: positive mass sums ``v + 1`` over positive tokens, negative mass
   ``1 - v`` over negative tokens, neutral mass counts zero tokens; the
   punctuation amount goes to the larger of the first two.  Each is divided by
   the total and rounded to three decimals.

Every step is a built-in expression over arrays, so scoring runs inside the
JVM with no Python worker and no shuffle; the lexicon travels with the plan as
a literal whose size is checked when it is built (see ``operators.lexicon``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import let

# Characters trimmed from both ends of every token.
TRIM_PATTERN = r"""^[.,;:!?'"-]+|[.,;:!?'"-]+$"""
WHITESPACE_PATTERN = r"(?U)\s+"

# Modifier kinds, coded as small integers inside the token arrays.
KIND_CODES = {"booster": 1, "dampener": 2, "negator": 3, "contrast": 4}


def no_entry() -> Column:
    """The entry of a token found in neither the lexicon nor the modifier table."""
    return F.struct(F.lit(0.0).alias("v"), F.lit(0).alias("k"))


@dataclass(frozen=True)
class Rules:
    """Constants of the scoring rules (the published VADER values)."""

    caps_boost: float = 0.733
    degree_step: float = 0.293
    degree_decay: tuple = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclaim_step: float = 0.292
    exclaim_max: int = 4
    question_step: float = 0.18
    question_cap: float = 0.96
    alpha: float = 15.0


def _sign(x: Column) -> Column:
    return F.signum(x)


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def tokens(text: Column) -> Column:
    """Rule 1 tokens of ``text``: split, trimmed, empty tokens dropped."""
    parts = F.split(text, WHITESPACE_PATTERN)
    trimmed = F.transform(parts, lambda w: F.regexp_replace(w, TRIM_PATTERN, ""))
    return F.filter(trimmed, lambda t: t != F.lit(""))


def punctuation_amount(text: Column, rules: Rules = Rules()) -> Column:
    """Rule 6 emphasis amount of ``text`` (0 when there is no emphasis)."""
    bangs = F.least(_count_char(text, "!"), F.lit(rules.exclaim_max))
    questions = _count_char(text, "?")
    q_amount = (
        F.when(questions > 3, F.lit(rules.question_cap))
        .when(questions > 1, questions * rules.question_step)
        .otherwise(F.lit(0.0))
    )
    return bangs * rules.exclaim_step + q_amount


class Scorer:
    """Adds score columns to a DataFrame with a text column.

    ``entry(lower_token) -> Column`` gives a token's ``struct<v: double,
    k: int>``: its valence (0 when it has none) and its modifier code (0 when
    it is no modifier), or null for a token in neither table.  It is built by
    ``operators.lexicon``.
    """

    def __init__(self, entry, rules: Rules = Rules()):
        self.entry = entry
        self.rules = rules
        self._columns = {}

    def token_valences(self, text: Column) -> Column:
        """The array of final per-token valences of ``text`` (rules 1 to 5)."""
        r = self.rules

        def valences(words: Column, entries: Column, kinds: Column, first_contrast: Column) -> Column:
            def final(v, i):
                word = F.get(words, i)
                caps = (word == F.upper(word)) & (word != F.lower(word)) & F.regexp_like(text, F.lit(r"\p{Ll}"))
                v = v + F.when(caps, _sign(v) * r.caps_boost).otherwise(0.0)
                for back, decay in zip((1, 2, 3), r.degree_decay):
                    k = F.get(kinds, i - back)
                    step = r.degree_step * decay
                    v = v + F.when(k == 1, _sign(v) * step).when(k == 2, -_sign(v) * step).otherwise(0.0)
                negations = sum(F.when(F.get(kinds, i - back) == 3, 1).otherwise(0) for back in (1, 2, 3))
                v = v * F.pow(F.lit(r.negation_factor), negations)
                return (
                    F.when(first_contrast < 0, v)
                    .when(i < first_contrast, v * r.before_contrast)
                    .when(i > first_contrast, v * r.after_contrast)
                    .otherwise(v)
                )

            # Every rule scales or signs the token's own valence, so a token
            # without one (unknown, or a degree word) scores 0 with no further
            # work; most tokens of a post are such tokens.
            return F.transform(
                entries, lambda e, i: F.when((e["v"] != 0.0) & ~e["k"].isin(1, 2), final(e["v"], i)).otherwise(0.0)
            )

        def from_entries(words: Column, entries: Column) -> Column:
            return let(
                entries["k"],
                lambda kinds: let(
                    F.coalesce(F.array_position(kinds, 4), F.lit(0)) - 1,
                    lambda first_contrast: valences(words, entries, kinds, first_contrast),
                ),
            )

        return let(
            tokens(text),
            lambda words: let(
                F.transform(words, lambda t: self.entry(F.lower(t))), lambda entries: from_entries(words, entries)
            ),
        )

    def score(self, text: Column, components: bool = False) -> Column:
        """Struct of ``compound`` (and ``pos``, ``neg``, ``neu`` when ``components``).

        Null text gives null scores; text without tokens gives zeros.  Every
        intermediate is bound once to a lambda variable, so the expression
        stays linear in size however often the optimizer inlines it.
        """
        r = self.rules

        def summary(t: Column, v: Column) -> Column:
            def from_total(total: Column, amount: Column) -> Column:
                compound = let(
                    total + _sign(total) * amount,
                    lambda e: F.round(e / F.sqrt(e * e + r.alpha), 4),
                )
                fields = [F.when(t.isNull(), F.lit(None).cast("double")).otherwise(compound).alias("compound")]
                if components:
                    fields += [parts(t, v, amount)[name].alias(name) for name in ("pos", "neg", "neu")]
                return F.struct(*fields)

            return let(
                F.round(F.aggregate(v, F.lit(0.0), lambda a, x: a + x), 6),
                lambda total: let(punctuation_amount(t, r), lambda amount: from_total(total, amount)),
            )

        def parts(t: Column, v: Column, amount: Column) -> Column:
            pos_mass = F.aggregate(F.filter(v, lambda x: x > 0), F.lit(0.0), lambda a, x: a + x + 1.0)
            neg_mass = F.aggregate(F.filter(v, lambda x: x < 0), F.lit(0.0), lambda a, x: a + (1.0 - x))
            neu_mass = F.size(F.filter(v, lambda x: x == 0)).cast("double")

            def shares(pm: Column, nm: Column, um: Column) -> Column:
                pm2 = F.when(pm > nm, pm + amount).otherwise(pm)
                nm2 = F.when(nm > pm, nm + amount).otherwise(nm)

                def ratio(mass: Column, tot: Column) -> Column:
                    return (
                        F.when(t.isNull(), F.lit(None).cast("double"))
                        .when(tot == 0, F.lit(0.0))
                        .otherwise(F.round(mass / tot, 3))
                    )

                return let(
                    F.struct(pm2.alias("p"), nm2.alias("n")),
                    lambda m: let(
                        m["p"] + m["n"] + um,
                        lambda tot: F.struct(
                            ratio(m["p"], tot).alias("pos"), ratio(m["n"], tot).alias("neg"), ratio(um, tot).alias("neu")
                        ),
                    ),
                )

            return let(
                F.struct(pos_mass.alias("p"), neg_mass.alias("n"), neu_mass.alias("u")),
                lambda m: shares(m["p"], m["n"], m["u"]),
            )

        return let(text, lambda t: let(self.token_valences(t), lambda v: summary(t, v)))

    def with_scores(self, df: DataFrame, text_col: str = "text", components: bool = False) -> DataFrame:
        """Adds ``compound`` (and ``pos``, ``neg``, ``neu`` when ``components``).

        The expression is built once for each column name, as building it takes longer
        than scoring a small micro-batch.
        """
        names = ["compound"] + (["pos", "neg", "neu"] if components else [])
        if (text_col, components) not in self._columns:
            self._columns[text_col, components] = self.score(F.col(text_col), components)
        scored = df.withColumn("__score", self._columns[text_col, components])
        return scored.withColumns({n: F.col("__score")[n] for n in names}).drop("__score")
