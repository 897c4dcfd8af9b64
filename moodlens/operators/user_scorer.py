"""Scoring models supplied by the user in place of the built-in lexicon scorer.

A model only has to produce a compound score in [-1, 1] per text; the label
cut-offs and the ``error`` label stay fixed (``functions.labels``).  Two forms
are accepted:

* ``ColumnModel``: a function from the text Column to a compound Column.
  It stays inside the JVM and whole-stage code generation; prefer it.
* ``PandasModel``: a function from a pandas Series of texts to a Series of
  scores, run as an Arrow-batched pandas UDF.  A batch that raises is scored
  again text by text, and a text whose scoring raises, or whose score is not
  a finite number, gets a null score and hence the ``error`` label.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import label_from_compound


class ColumnModel:
    def __init__(self, score: Callable[[Column], Column]):
        self._score = score

    def compound(self, text: Column) -> Column:
        return self._score(text).cast("double")


def _finite(x) -> float | None:
    try:
        v = float(x)
    except (TypeError, ValueError):
        return None
    return v if math.isfinite(v) else None


class PandasModel:
    def __init__(self, score: Callable[[pd.Series], pd.Series]):
        self._score = score

    def compound(self, text: Column) -> Column:
        score = self._score

        def run(texts: pd.Series) -> pd.Series:
            try:
                out = list(score(texts))
                if len(out) != len(texts):
                    raise ValueError("model returned a different number of scores")
            except Exception:
                out = []
                for t in texts:
                    try:
                        out.append(list(score(pd.Series([t], dtype=object)))[0])
                    except Exception:
                        out.append(None)
            return pd.Series([None if t is None else _finite(v) for t, v in zip(texts, out)], dtype=object)

        return F.pandas_udf(run, "double")(text)


def label_with(posts: DataFrame, model, text_col: str = "text") -> DataFrame:
    """Adds ``compound`` from ``model`` and the fixed-cut-off ``sentiment``.

    A null text, and any score outside [-1, 1], gives a null compound and the
    ``error`` label.
    """
    c = model.compound(F.col(text_col))
    checked = F.when(F.col(text_col).isNotNull() & c.between(-1.0, 1.0), c)
    scored = posts.withColumn("compound", checked)
    return scored.withColumn("sentiment", label_from_compound(F.col("compound")))


def mean_valence_model(valences: dict, trim: str = ".,;:!?'\"-") -> Callable[[pd.Series], pd.Series]:
    """An example model: the mean lexicon valence of the matched words of a
    text, divided by 4 so it falls in [-1, 1]; 0 when no word matches.

    ``valences`` maps lower-case tokens to valences in [-4, 4]; it is shipped
    with the function to every Python worker, so keep it bounded.
    """

    def score(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text is None:
                out.append(None)
                continue
            found = [valences[w] for w in (t.strip(trim).lower() for t in text.split()) if w in valences]
            out.append(sum(found) / len(found) / 4.0 if found else 0.0)
        return pd.Series(out, dtype=object)

    return score
