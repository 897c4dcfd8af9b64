"""User-supplied scoring models keep the fixed cut-offs and the error label."""

import pandas as pd
from pyspark.sql import functions as F

from moodlens.operators.user_scorer import ColumnModel, PandasModel, label_with, mean_valence_model
from moodlens.plans import message_jobs

VALENCES = {"good": 2.0, "bad": -2.5, "great": 3.1, "awful": -3.0, "ok": 0.9}

# Made-up posts for the test, including a null text, punctuation, capitals and no known word.
TEXTS = [
    ("a", "good day"),
    ("b", "Bad, BAD weather!"),
    ("c", "great and awful"),
    ("d", None),
    ("e", "nothing known here"),
    ("f", "ok"),
    ("g", ""),
    ("h", "boom"),
]


def expected_label(compound):
    if compound is None:
        return "error"
    if compound >= 0.05:
        return "positive"
    if compound <= -0.05:
        return "negative"
    return "neutral"


def brute_force(text):
    if text is None:
        return None
    found = [VALENCES[w] for w in (t.strip(".,;:!?'\"-").lower() for t in text.split()) if w in VALENCES]
    return sum(found) / len(found) / 4.0 if found else 0.0


def test_pandas_model_matches_plain_python(spark):
    posts = spark.createDataFrame(TEXTS, "id string, text string")
    out = {r["id"]: r for r in label_with(posts, PandasModel(mean_valence_model(VALENCES))).collect()}
    for pid, text in TEXTS:
        want = brute_force(text)
        got = out[pid]["compound"]
        assert (got is None and want is None) or abs(got - want) < 1e-12
        assert out[pid]["sentiment"] == expected_label(want)


def test_failing_texts_get_the_error_label(spark):
    def fragile(texts: pd.Series) -> pd.Series:
        def one(t):
            if t is None or "boom" in t:
                raise ValueError("cannot score")
            return 2.0 if "ok" in t else 0.5

        return pd.Series([one(t) for t in texts])

    posts = spark.createDataFrame(TEXTS, "id string, text string")
    out = {r["id"]: r["sentiment"] for r in label_with(posts, PandasModel(fragile)).collect()}
    assert out["h"] == "error"  # raised
    assert out["d"] == "error"  # null text
    assert out["f"] == "error"  # 2.0 is outside [-1, 1]
    assert out["a"] == "positive"


def test_column_model_stays_in_the_jvm(spark):
    posts = spark.createDataFrame(TEXTS, "id string, text string")
    model = ColumnModel(lambda t: F.when(F.length(t) > 8, F.lit(-0.5)).otherwise(F.lit(0.0)))
    out = label_with(posts, model)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    got = {r["id"]: r["sentiment"] for r in out.collect()}
    assert got == {"a": "neutral", "b": "negative", "c": "negative", "d": "error", "e": "negative", "f": "neutral", "g": "neutral", "h": "neutral"}


def test_custom_scorer_job_labels_every_valid_message(spark, odd):
    labelled = message_jobs.custom_scorer(spark, odd)
    valid = message_jobs.decode_posts(spark, odd)
    assert labelled.columns == ["partition", "offset", "id", "compound", "sentiment"]
    assert labelled.count() == valid.count()
    assert labelled.where(~F.col("sentiment").isin("positive", "negative", "neutral", "error")).count() == 0
    assert labelled.where(F.col("compound").isNull() != (F.col("sentiment") == "error")).count() == 0
