"""License scans against plain-Python phrase search and set comparison."""

import random
import re

from moodlens.llm.licenses import PHRASES, STEP, TEMPLATES, THRESHOLD, scan

SCHEMA = "doc_id long, text string, matches string"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def made_up_rows():
    """Invented filler with license notices, whole, shortened and broken up."""
    rng = random.Random(8)
    filler = ["the", "of", "software", "license", "public", "mit", "général", "x1"] + [f"w{i}" for i in range(90)]
    rows = []
    for i in range(150):
        text = rng.choices(filler, k=rng.randrange(1, 300))
        notice = rng.choice(list(TEMPLATES.values())).split(" ")
        kept = [w for w in notice if rng.random() > rng.choice([0, 0.1, 0.3])]
        at = rng.randrange(len(text))
        text[at:at] = kept if i % 2 else rng.choice(["MIT\nLicense!", "GNU General Public  License", "apache-license"]).split(" ")
        rows.append((i, " ".join(text), "x"))
    return [*rows, (200, None, None), (201, "", "x"), (202, "mit", "x"), (None, "MIT License MIT License", "x"), rows[1]]


def test_scan(spark):
    rows = made_up_rows()
    got = {r.doc_id: r for r in scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    some = 0
    for doc_id, text, _ in rows:
        words, r = words_of(text), got[doc_id]
        places = {
            (label, i)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        }
        matches = set()
        for start in range(0, len(words), STEP):
            block = set(words[start : start + 2 * STEP])
            for label, template in TEMPLATES.items():
                wanted = set(words_of(template))
                if len(block & wanted) >= THRESHOLD * len(wanted):
                    matches.add((label, start, len(block & wanted) / len(wanted)))
        assert r.n_words == len(words)
        assert {tuple(p) for p in r.places} == places and len(r.places) == len(places)
        assert {tuple(m) for m in r["matches"]} == matches and len(r["matches"]) == len(matches)
        some += bool(matches)
    assert some > 30


def test_long_template(spark):
    notice = " ".join(f"n{i}" for i in range(200))
    rows = [(at, "w " * at + notice + " w" * 50, "x") for at in (0, 1, 31, 150, 199, 200, 333)]
    got = scan(spark.createDataFrame(rows, SCHEMA), TEMPLATES | {"long": notice}).collect()
    assert len(got) == len(rows)
    assert all(("long", 1.0) in {(m.label, m.containment) for m in r["matches"]} for r in got)


def test_empty_table(spark):
    assert scan(spark.createDataFrame([], SCHEMA)).count() == 0
