"""Unknown words against a plain-Python count of the same words."""

import re
from collections import Counter

import pytest

from moodlens.operators.vocabulary import lexicon_gaps
from moodlens.plans import message_jobs
from moodlens.sources.tables import read_table

# The characters that Unicode counts as white space.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def plain_gaps(posts, known):
    counts = {}
    for text, label in posts:
        words = Counter(w.strip(".,;:!?'\"-").lower() for w in re.split(f"[{SPACES}]+", text or ""))
        for word, n in words.items():
            if word and not word.startswith("#") and word not in known:
                row = counts.setdefault(word, [0, 0, 0, 0, 0])
                row[0] += n
                row[1] += 1
                for i, name in enumerate(("positive", "negative", "neutral")):
                    row[2 + i] += label == name
    return {(word, *row) for word, row in counts.items()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_gaps(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    posts = [(r.text, r.true_sentiment) for r in message_jobs.upsert_posts(spark, data_dir).collect()]
    known = {r.token for r in message_jobs.load_lexicon(spark, data_dir).collect()}
    known |= {r.token for r in read_table(spark, data_dir, "modifier_terms").collect()}
    got = message_jobs.lexicon_gaps(spark, data_dir).collect()
    assert got and {tuple(r) for r in got} == plain_gaps(posts, known) and len(got) == len({r.word for r in got})


def test_made_up_words(spark):
    # Texts made up for this test.
    posts = [("Ça ça  \xa0ÇA! -- #tag '#x' good", "positive"), ("ca GOOD\u3000İx --#y", None), (None, "negative"), ("", "neutral")]
    df = spark.createDataFrame(posts, "text string, true_sentiment string")
    terms = spark.createDataFrame([("good",), ("Ca",)], "token string")
    got = {tuple(r) for r in lexicon_gaps(df, terms, terms.limit(0)).collect()}
    assert got == {("ça", 3, 1, 1, 0, 0), ("ca", 1, 1, 0, 0, 0), ("i̇x", 1, 1, 0, 0, 0)} == plain_gaps(posts, {"good", "Ca"})
