"""Near-duplicate groups against all pairs compared in plain Python."""

import random

from moodlens.llm.near_duplicates import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, node string"


def shingle_set(text):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def expected(rows):
    sets = [shingle_set(text) for _, text, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for i, (doc_id, _, _) in enumerate(rows):
        ids = [rows[k][0] for k in range(len(rows)) if group[k] == group[i] and rows[k][0] is not None]
        least = min(ids, default=None)
        out.append((doc_id, len(sets[i]), least, doc_id == least))
    return out


def made_up_rows():
    """Invented texts: chains of edits, a shared passage, copies and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows, passage = [], [rng.choice(words) for _ in range(60)]
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([4, 30, 120, 300]))]
        for _ in range(8):
            rows.append(" ".join(text))
            text = text.copy()
            for _ in range(max(1, len(text) // 60)):
                text[rng.randrange(len(text))] = rng.choice(words)
    rows += [" ".join(passage + [rng.choice(words) for _ in range(30)]) for _ in range(30)]
    rows += [None, "", " \t\n", "one two", "ONE  two", "é É", "É é", "one\x0btwo", "x" * 50_000, rows[0], rows[0]]
    rng.shuffle(rows)
    out = [(i, text, "extra") for i, text in enumerate(rows)]
    return [*out, out[3], (None, rows[3], None), (None, "only this one has no id at all", None)]


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected(rows), key=key)


def test_one_row_of_each_group_stays(spark):
    rows = made_up_rows()
    left = without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "node"]
    groups = {(least if least is not None else text) for (_, text, _), (_, n, least, _) in zip(rows, expected(rows)) if n}
    wordless = [r for r in rows if not (r[1] or "").strip()]
    assert left.count() == len(groups) + len(wordless)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).count() == 0
    assert without_near_duplicates(docs).count() == 0
