"""History, relabelling and backfill of the post store against plain Python."""

import json

import pytest

from moodlens.operators.history import as_of
from moodlens.operators.loader import direct_load
from moodlens.operators.relabel import relabel
from moodlens.operators.store import AlertStore, PostStore, Quarantine
from moodlens.plans import inputs, message_jobs, store_jobs
from moodlens.plans.backfill import backfill_topic, run_backfill, starting_offsets
from moodlens.schemas import POST_COLUMNS
from moodlens.session import run_dir

from helpers import rows


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_readers_see_one_version_at_every_batch(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    loaded = inputs.loaded(spark, data_dir).collect()
    history = store_jobs.load_visibility(spark, data_dir)
    got = history.collect()
    assert len(got) == len({(r.id, r.visible_from) for r in got}) == len({(r.id, r.load_batch) for r in loaded})
    versions = {}
    for r in got:
        versions.setdefault(r.id, []).append(r)
    seen, expected = {}, {}
    for r in sorted(loaded, key=lambda r: r.load_batch):
        seen.setdefault(r.load_batch, []).append(r)
    for batch, group in seen.items():
        for r in group:
            expected[r.id] = tuple(r[c] for c in POST_COLUMNS)
        for r in group:
            current = [v for v in versions[r.id] if v.visible_from <= batch and (v.replaced_at is None or v.replaced_at > batch)]
            assert [tuple(v[c] for c in POST_COLUMNS) for v in current] == [expected[r.id]]
    middle = sorted(seen)[len(seen) // 2]
    ids = {r.id for r in loaded if r.load_batch <= middle}
    assert sorted(r.id for r in as_of(history, middle).collect()) == sorted(ids)
    assert rows(as_of(history, max(seen))) == rows(store_jobs.direct_load_posts(spark, data_dir))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_relabelling(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scorer = inputs.scorer(spark, data_dir)
    store = PostStore(spark, run_dir(spark, "relabel-test"))
    direct_load(store, inputs.loaded(spark, data_dir))
    before = {r.id: r for r in store.read().collect()}
    scores = {r.id: r.compound for r in scorer.with_scores(store.read()).collect()}

    outcome = relabel(store, scorer).collect()
    label = lambda c: "error" if c is None else "positive" if c >= 0.05 else "negative" if c <= -0.05 else "neutral"
    assert {tuple(r) for r in outcome} == {
        (i, r.sentiment, scores[i], label(scores[i]), r.sentiment != label(scores[i])) for i, r in before.items()
    }
    assert len(outcome) == len(before) and any(r.changed for r in outcome)
    after = {r.id: r for r in store.read().collect()}
    assert after.keys() == before.keys()
    for i, row in after.items():
        assert row.sentiment == label(scores[i])
        assert all(row[c] == before[i][c] for c in POST_COLUMNS if c != "sentiment")

    versions = store.versions().count()
    assert versions == inputs.loaded(spark, data_dir).count() + sum(r.changed for r in outcome)
    assert not any(r.changed for r in relabel(store, scorer).collect())
    assert store.versions().count() == versions


def test_a_newer_message_wins_over_a_relabelled_version(spark, tiny):
    store = PostStore(spark, run_dir(spark, "relabel-test"))
    store.ensure()
    # Made-up posts: the second message is written to the store after the relabelling.
    post = lambda text, offset: (("a", "u", text, None, None, None, None, None), offset)
    for step, (fields, offset) in enumerate([post("awful", 1), post("newer", 2)]):
        df = spark.createDataFrame([fields], store.read().schema).selectExpr(
            "*", "timestamp'2024-01-01' _ts", "0 _part", f"{offset}L _seq", "0 _rev"
        )
        store.append(df, "test", step)
        if step == 0:
            relabel(store, inputs.scorer(spark, tiny))
            assert store.read().first().sentiment is not None
    assert store.read().first().text == "newer"


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_backfill_accounts_for_every_message(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    messages = inputs.messages(spark, data_dir).select("partition", "offset", "broker_time").collect()
    accepted = {(r.partition, r.offset): r.id for r in message_jobs.decode_posts(spark, data_dir).collect()}
    winners = {}
    for m in messages:
        if (m.partition, m.offset) in accepted:
            key = accepted[m.partition, m.offset]
            winners[key] = max(winners.get(key, (m.broker_time, m.partition, m.offset)), (m.broker_time, m.partition, m.offset))
    want = []
    for part in {m.partition for m in messages}:
        offsets = [m.offset for m in messages if m.partition == part]
        good = sum((part, o) in accepted for o in offsets)
        stored = sum(w[1] == part for w in winners.values())
        want.append((part, len(offsets), good, len(offsets) - good, stored, good - stored, max(offsets) + 1))
    report = backfill_topic(spark, data_dir)
    assert sorted(tuple(r) for r in report.collect()) == sorted(want)
    assert json.loads(starting_offsets(report, "t")) == {"t": {str(w[0]): w[6] for w in want}}


def test_backfill_fills_three_stores_and_a_rerun_changes_none(spark, tiny):
    root = run_dir(spark, "backfill-test")
    posts, quarantine, alerts = PostStore(spark, f"{root}/p"), Quarantine(spark, f"{root}/q"), AlertStore(spark, f"{root}/a")
    run = lambda: rows(run_backfill(inputs.classified(spark, tiny), inputs.scorer(spark, tiny), posts, quarantine, alerts))
    first = run()
    state = [rows(posts.versions()), rows(posts.read()), rows(quarantine.read()), rows(alerts.read())]
    assert state[1] == rows(message_jobs.upsert_posts(spark, tiny))
    assert state[2] == rows(message_jobs.rejected_posts(spark, tiny))
    assert len(state[3]) == message_jobs.window_alerts(spark, tiny).count() > 0
    assert run() == first
    assert [rows(posts.versions()), rows(posts.read()), rows(quarantine.read()), rows(alerts.read())] == state


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_existing_stores_keep_their_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    posts, alerts = store_jobs.filled_stores(spark, data_dir, run_dir(spark, "ensure-test"))
    before = rows(posts.read()), rows(alerts.read())
    store_jobs.ensure_stores(posts, alerts)
    assert (rows(posts.read()), rows(alerts.read())) == before
    assert len(before[0]) == store_jobs.direct_load_posts(spark, data_dir).count()
    assert len(before[1]) == inputs.alert_log(spark, data_dir).select("alert_id").distinct().count()
    listed = store_jobs.ensure_tables(spark, data_dir).collect()
    assert [r.column_name for r in sorted(listed, key=lambda r: (r.table_name, r.position)) if r.table_name == "posts"] == POST_COLUMNS
