"""Streaming jobs on small made-up files, with a stop and restart between them."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from reelcraft.operators import timeline
from reelcraft.sources.schemas import RATINGS_SOURCE, TAGS_SOURCE
from reelcraft.streaming import streams
from reelcraft.streaming.bursts import join_runs, runs_of
from reelcraft.streaming.sink import append_winners, read_winners

# (userId, movieId, rating, timestamp): a late row, a repeat, a re-rating,
# NULLs and a time in milliseconds.
BATCHES = [
    [(1, 10, 4.0, 1_000_000), (1, 10, 4.0, 1_000_000), (2, 10, 3.0, 1_086_400), (3, 11, None, 1_000_100)],
    [(1, 10, 2.0, 1_200_000), (2, 10, 5.0, 1_086_400), (None, 10, 1.0, 5), (4, 12, 1.0, 1_600_000_000_000)],
    [(1, 10, 5.0, 1_100_000), (3, 11, 3.5, None), (5, 13, 2.5, 900_000)],
]


def _write_batches(spark, batches, schema, folder):
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/staging/{n}")


def _run(spark, start, folder, n_batches):
    watched = f"{folder}/incoming"
    os.makedirs(watched, exist_ok=True)
    q = None
    for n in range(n_batches):
        src = [f for f in os.listdir(f"{folder}/staging/{n}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/staging/{n}/{src}", f"{watched}/{n:03d}.parquet")
        os.utime(f"{watched}/{n:03d}.parquet", (1_000 + n, 1_000 + n))
        q = q or start(watched)
        q.processAllAvailable()
        if n == 0:
            q.stop()
            q = None
    q.stop()


def test_latest_ratings_stream(spark):
    folder = tempfile.mkdtemp(prefix="stream-latest-")
    _write_batches(spark, BATCHES, RATINGS_SOURCE, folder)
    table, ckpt = f"{folder}/table", f"{folder}/ckpt"
    _run(spark, lambda w: streams.start_latest_ratings(spark, w, table, ckpt), folder, 3)
    got = sorted(tuple(r) for r in streams.read_latest_ratings(spark, table).collect())
    assert got == [(1, 10, 2.0, 1_200_000), (2, 10, 5.0, 1_086_400), (3, 11, None, 1_000_100),
                   (4, 12, 1.0, 1_600_000_000_000), (5, 13, 2.5, 900_000)]


def test_daily_counts_stream(spark):
    folder = tempfile.mkdtemp(prefix="stream-daily-")
    _write_batches(spark, BATCHES, RATINGS_SOURCE, folder)
    table, ckpt = f"{folder}/table", f"{folder}/ckpt"
    _run(spark, lambda w: streams.start_daily_rating_counts(spark, w, table, ckpt), folder, 3)
    got = {r.day.isoformat(): (r.n_ratings, r.avg_rating) for r in
           streams.read_daily_rating_counts(spark, table).collect()}
    assert got == {"1970-01-01": (1, 1.0), "1970-01-11": (1, 2.5), "1970-01-12": (3, 4.0),
                   "1970-01-13": (3, 13.0 / 3), "1970-01-14": (1, 2.0)}


def test_tag_counts_stream(spark):
    folder = tempfile.mkdtemp(prefix="stream-tags-")
    batches = [[(1, 10, "Dark  Humor", 1), (1, 11, "dark humor", 2), (2, 10, " ", 3)],
               [(2, 10, "DARK HUMOR", 4), (3, 10, None, 5), (2, 12, "twist", 6)]]
    _write_batches(spark, batches, TAGS_SOURCE, folder)
    table, ckpt = f"{folder}/table", f"{folder}/ckpt"
    _run(spark, lambda w: streams.start_tag_counts(spark, w, table, ckpt), folder, 2)
    got = sorted(tuple(r) for r in streams.read_tag_counts(spark, table).collect())
    assert got == [("dark humor", 3, 2), ("twist", 1, 1)]


def test_a_batch_written_twice_or_in_part_changes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="upsert-") + "/table"
    batch = spark.createDataFrame(BATCHES[0] + BATCHES[2], RATINGS_SOURCE).filter(F.col("userId").isNotNull())
    read = lambda: sorted(tuple(r) for r in read_winners(spark, folder, *streams.LATEST_TABLE).collect())
    append_winners(batch.where("userId = 1"), folder, *streams.LATEST_TABLE)  # a stop in the middle of a batch
    append_winners(batch, folder, *streams.LATEST_TABLE)
    first = read()
    assert [r[0] for r in first] == [1, 2, 3, 5]
    append_winners(batch, folder, *streams.LATEST_TABLE)
    assert read() == first


def test_one_alert_for_each_burst(spark):
    """Made-up ratings: a late one joins two runs of movie 7, and movie 8 never has enough users."""
    first = [(u, 7, 1.0, 1000 * u) for u in range(1, 6)] + [(1, 8, 1.0, t) for t in range(0, 9000, 1000)]
    second = [(u, 7, 1.0, 12_000 + u) for u in range(3)] + first[:3] + [(9, 9, 1.0, None), (None, 7, 1.0, 5)]
    third = [(5, 7, 1.0, 8500), (6, 7, 2.0, 50_000)] + [(u, 7, 2.0, 50_001) for u in range(5)]
    folder = tempfile.mkdtemp(prefix="bursts-")
    _write_batches(spark, [first, second, third], RATINGS_SOURCE, folder)
    _run(spark, lambda watched: streams.start_burst_alerts(spark, watched, f"{folder}/alerts", f"{folder}/ckpt"), folder, 3)
    alerts = spark.read.parquet(f"{folder}/alerts")
    assert sorted(map(tuple, alerts.collect())) == [(7, 1000, 5000), (7, 50_000, 50_001)]
    final = timeline.rating_bursts(spark.read.schema(RATINGS_SOURCE).parquet(f"{folder}/incoming"))
    assert sorted(map(tuple, final.collect())) == [(7, 1000, 12_002, 6), (7, 50_000, 50_001, 6)]


def test_runs_do_not_depend_on_arrival():
    chance = random.Random(2)
    events = [(chance.randrange(60) * 1800, chance.randrange(12)) for _ in range(150)]
    whole = runs_of(*map(np.array, zip(*events)))
    for _ in range(20):
        chance.shuffle(events)
        runs = []
        for part in (events[:20], events[20:90], events[90:]):
            runs, _due = join_runs(runs + runs_of(*map(np.array, zip(*part))))
        assert [(r.start, r.end, len(r.users)) for r in runs] == [(r.start, r.end, len(r.users)) for r in whole]


def test_tags_and_ratings_meet_whichever_comes_first(spark):
    week = 604_800
    ratings = [[(1, 10, 4.0, week), (1, 10, 4.0, week), (2, 10, 3.0, 0)], [(3, 11, 2.0, 5 * week), (1, 10, None, 5)]]
    tags = [[(3, 11, "early", 4 * week), (1, 10, "", 2 * week), (1, 10, "late", 2 * week + 1)], [(1, 10, "before", 9), (2, 10, None, 0), (2, 11, "other", 0)]]
    folder = tempfile.mkdtemp(prefix="tagged-")
    for name, batches, schema in (("ratings", ratings, RATINGS_SOURCE), ("tags", tags, TAGS_SOURCE)):
        os.makedirs(f"{folder}/{name}")
        _write_batches(spark, batches, schema, f"{folder}/{name}")
    os.makedirs(f"{folder}/tags/incoming")
    start = lambda watched: streams.start_tagged_ratings(spark, f"{folder}/ratings/incoming", f"{folder}/tags/incoming", f"{folder}/table", f"{folder}/ckpt")
    _run(spark, start, f"{folder}/ratings", 2)
    _run(spark, start, f"{folder}/tags", 2)
    want = [(1, 10, 4.0, week, "", 2 * week)] * 2 + [(1, 10, 4.0, week, "before", 9)] * 2 + [(3, 11, 2.0, 5 * week, "early", 4 * week)]
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/table").collect())) == sorted(want)
    with open(f"{folder}/ckpt/offsets/0") as saved:
        assert "RocksDBStateStoreProvider" in saved.read()  # waiting rows may outgrow memory
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    bounded = streams.tagged_ratings(spark.readStream.schema(RATINGS_SOURCE).parquet(f"{folder}/ratings/incoming"),
                                     spark.readStream.schema(TAGS_SOURCE).parquet(f"{folder}/tags/incoming"), "30 days")
    query = bounded.writeStream.format("memory").queryName("bounded_pairs").option("checkpointLocation", f"{folder}/ckpt-bounded").start()
    query.processAllAvailable()
    assert spark.table("bounded_pairs").count() == len(want)
    spark.createDataFrame([(8, 8, 1.0, 90 * week)], RATINGS_SOURCE).write.mode("append").parquet(f"{folder}/ratings/incoming")
    spark.createDataFrame([(9, 9, "x", 90 * week)], TAGS_SOURCE).write.mode("append").parquet(f"{folder}/tags/incoming")
    query.processAllAvailable()
    held = sum(o["numRowsTotal"] for o in query.lastProgress["stateOperators"])
    query.stop()
    assert held == 2  # the two new rows; all older ones are released
