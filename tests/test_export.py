"""The export job across stops and repeated batches, and a second run after it."""

import os

import pytest

from casegrid.operators.offsets import stored_offsets
from casegrid.plans import streams as stream_plans
from casegrid.plans import supplies as supply_plans
from casegrid.sources.tables import read_table, table_path
from casegrid.sources.topics import read_landed_topic, stream_landed_topic
from casegrid.streaming import export as SE

from conftest import rows
from test_streams import arrive, drain, hide, land_in_parts
import model


def expected(folder, stored):
    """What is left after the positions ``{(topic, partition): offset}``, counted in plain Python."""
    feed = model.load(folder, "supply_feed")
    accepted = {(m["topic"], m["partition"], m["offset"]) for m in model.decode_movements(feed)[0]}
    left = {}
    for topic, partition, offset in {(r["topic"], r["partition"], r["offset"]) for r in feed}:
        if offset >= stored.get((topic, partition), float("inf")):
            left.setdefault((topic, partition), []).append(offset)
    return sorted([(*key, stored[key], max(found) + 1, len(found), sum((*key, o) in accepted for o in found))
                   for key, found in left.items()], key=repr)


def positions(df, group):
    return {(r["topic"], r["partition"]): r["offset"] for r in df.collect() if r["groupid"] == group}


@pytest.mark.parametrize("group", ["audit-export", "legacy-report"])
def test_export_counts_what_was_left(spark, small_dir, group):
    want = expected(small_dir, positions(supply_plans.stored_offsets(spark, small_dir), group))
    assert want
    assert rows(stream_plans.resumed_export_stream(spark, small_dir, group)) == want


def test_export_survives_stops_and_runs_once(spark, small_dir, tmp_path):
    commits = read_table(spark, small_dir, "offset_commits")
    stored = stored_offsets(commits)
    feed = read_landed_topic(spark, table_path(small_dir, "supply_feed"))
    landing, store, checkpoint = (str(tmp_path / name) for name in ("landing", "store", "checkpoint"))
    os.mkdir(landing)
    paths = land_in_parts(table_path(small_dir, "supply_feed"), landing, 4, copies_every=40)

    def run(stored_now):
        starting = SE.first_positions(spark, feed, stored_now, store, "audit-export")
        drain(SE.start_export_job(spark, stream_landed_topic(spark, landing, 1, starting), store, checkpoint))

    hide(paths[3:])
    run(stored)
    arrive(paths[3:])
    # The restart must not start at what the first part has committed.
    after = stored_offsets(commits.unionByName(SE.read_commits(spark, store)))
    run(after)
    want = expected(small_dir, positions(stored, "audit-export"))
    assert rows(SE.export_summary(spark, store)) == want
    last = max(int(name.split("=")[1]) for name in os.listdir(os.path.join(store, "exported")))
    SE.export_batch(spark, feed.limit(0), last + 1, store, "audit-export")
    assert not os.path.exists(os.path.join(store, "exported", f"batch_id={last + 1}"))
    kept = {(r["topic"], r["partition"], r["offset"]) for r in SE.read_exported(spark, store).collect()}
    assert len(kept) == SE.read_exported(spark, store).count() == sum(r[5] for r in want)

    after = stored_offsets(commits.unionByName(SE.read_commits(spark, store)))
    moved = positions(after, "audit-export")
    assert moved == positions(stored, "audit-export") | {r[:2]: r[3] for r in want}
    assert positions(after, "legacy-report") == positions(stored, "legacy-report")
    assert expected(small_dir, moved) == []
    again = str(tmp_path / "again")
    starting = SE.first_positions(spark, feed, after, again, "audit-export")
    drain(SE.start_export_job(spark, stream_landed_topic(spark, landing, starting=starting), again,
                              str(tmp_path / "checkpoint-again")))
    assert SE.export_summary(spark, again).count() == 0
