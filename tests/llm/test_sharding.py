"""Shards hold every document once and are nearly equal in bytes."""

import random
import zlib
from collections import Counter, defaultdict

from moodlens.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, shard string"


def made_up_rows(n=3000):
    """Invented texts; a third of them are copies of one text."""
    rng = random.Random(6)
    rows = [(i, "é" * rng.randrange(200) if i % 3 else "a text with many copies", "x") for i in range(n)]
    return [*rows, (n, None, None), (n + 1, "", "x"), (None, "no id", "x"), rows[4], rows[4]]


def test_shards(spark):
    rows = made_up_rows()
    got = assign_shards(spark.createDataFrame(rows, SCHEMA), 7).collect()
    texts = [(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows]
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(texts)
    slots, sizes, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
        homes[r.text_crc32].add(r.shard)
    assert set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(size for _, size, _ in texts)
    # Copies stay together but for those of the frequent text and those at borders.
    assert sum(len(h) > 1 for h in homes.values()) <= 7


def test_few_and_no_rows(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
    one = assign_shards(spark.createDataFrame([(1, "a", "")], SCHEMA)).collect()
    assert [(r.doc_id, r.slot) for r in one] == [(1, 0)] and 0 <= one[0].shard < 40


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame(made_up_rows(50), SCHEMA)
    assert "Python" not in assign_shards(docs)._jdf.queryExecution().executedPlan().toString()
