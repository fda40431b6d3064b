"""Streams equal their batch form, across a stop and restart, with late and
redelivered rows."""

import os
from datetime import datetime

import pyarrow.parquet as pq

from inkwell.operators import personalize
from inkwell.sources import schemas
from inkwell.sources.entities import load
from inkwell.streaming.feed import read_snapshots, start_feed_stream
from inkwell.streaming.library import read_library, start_library_stream
from inkwell.streaming.sources import stream_table
from tests.compare import rows_of_spark


def split_files(src, dst, name, parts):
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"{name}-{i:02d}.parquet"))


def test_library_stream_survives_restart(spark, sf_small, tmp_path):
    src = os.path.join(sf_small, "library_edits.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    split_files(src, str(inbox), "library_edits", 4)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = stream_table(spark, str(inbox), "library_edits", max_files_per_trigger=1)
    q = start_library_stream(first, out, ckpt, available_now=False)
    q.processAllAvailable()
    q.stop()
    q = start_library_stream(stream_table(spark, str(inbox), "library_edits", 1), out, ckpt)
    q.awaitTermination()
    expected = personalize.library_state(load(spark, sf_small, "library_edits"))
    assert rows_of_spark(read_library(spark, out)) == rows_of_spark(expected)


def as_folders(src, dst, name):
    """The table ``name`` as a folder of files, as Spark writes it."""
    folder = dst / f"{name}.parquet"
    folder.mkdir()
    split_files(os.path.join(src, f"{name}.parquet"), str(folder), "part", 3)
    return str(dst)


def test_feed_stream_reads_tables_in_folders(spark, sf_small, tmp_path):
    source = as_folders(sf_small, tmp_path, "manga_updates")
    expected = personalize.feed_snapshots(load(spark, sf_small, "manga_updates"))
    q = start_feed_stream(stream_table(spark, source, "manga_updates"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    assert rows_of_spark(read_snapshots(spark, str(tmp_path / "out"))) == rows_of_spark(expected)


def test_library_stream_reads_tables_in_folders(spark, sf_small, tmp_path):
    source = as_folders(sf_small, tmp_path, "library_edits")
    q = start_library_stream(stream_table(spark, source, "library_edits"), str(tmp_path / "out"), str(tmp_path / "ckpt"), buckets=3)
    q.awaitTermination()
    expected = personalize.library_state(load(spark, sf_small, "library_edits"))
    assert rows_of_spark(read_library(spark, str(tmp_path / "out"))) == rows_of_spark(expected)


def at(day, minute=0):
    return datetime(2026, 11, day, 12, minute)


def test_library_stream_takes_the_first_delivery(spark, tmp_path):
    # Invented edits: redeliveries name another item, action, time or user, and some arrive before the copy that counts.
    edits = [
        [(1, 7, "a", "add", at(1), at(1)), (2, 7, "b", "add", at(2), at(2)), (3, 8, "a", "add", at(1), at(3)), (9, 9, "z", "add", at(1), at(9))],
        [(1, 7, "c", "add", at(1), at(5)), (2, 7, "b", "remove", at(4), at(5)), (4, 7, "a", "remove", at(3), at(4)), (3, 6, "a", "add", at(1), at(2))],
        [(5, 8, "d", "add", at(6), at(6)), (5, 8, "c", "add", at(6), at(6)), (9, 9, "z", "remove", at(1), at(8)), (2, 7, "b", "add", at(2), at(9))],
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for i, rows in enumerate(edits):
        frame = spark.createDataFrame(rows, schemas.TABLES["library_edits"]).toPandas()
        frame.to_parquet(inbox / f"library_edits-{i}.parquet", coerce_timestamps="us")
        q = start_library_stream(stream_table(spark, str(inbox), "library_edits"), str(tmp_path / "out"), str(tmp_path / "ckpt"), buckets=3)
        q.awaitTermination()
        expected = personalize.library_state(spark.createDataFrame(sum(edits[:i + 1], []), schemas.TABLES["library_edits"]))
        assert rows_of_spark(read_library(spark, str(tmp_path / "out"))) == rows_of_spark(expected)
    assert {(r.user_id, r.manga_id) for r in expected.collect()} == {(7, "b"), (6, "a"), (8, "c")}


def test_feed_stream_revises_only_days_that_change(spark, tmp_path):
    # Invented updates: the second batch moves update 2 to another day, the third changes one day only.
    updates = [
        [(k, item, "c", "en", at(day, k), at(day, k)) for k, (item, day) in enumerate([("a", 1), ("b", 2), ("c", 3), ("d", 3), ("a", 4), ("b", 4)])],
        [(2, "c", "c", "en", at(1, 30), at(2)), (20, "e", "c", "fr", at(3), at(9)), (21, "f", "c", None, at(3), at(9))],
        [(22, "a", "c", "en", at(3, 50), at(20))],
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out = str(tmp_path / "out")
    written = []
    for i, rows in enumerate(updates):
        frame = spark.createDataFrame([(u, m, c, lang, t, r) for u, m, c, lang, t, r in rows], schemas.TABLES["manga_updates"]).toPandas()
        frame.to_parquet(inbox / f"manga_updates-{i}.parquet", coerce_timestamps="us")
        start_feed_stream(stream_table(spark, str(inbox), "manga_updates"), out, str(tmp_path / "ckpt"), n=2).awaitTermination()
        expected = personalize.feed_snapshots(spark.createDataFrame(sum(updates[:i + 1], []), schemas.TABLES["manga_updates"]), n=2)
        assert rows_of_spark(read_snapshots(spark, out)) == rows_of_spark(expected)
        written.append({day.name: sorted(f.name for f in day.glob("*.parquet")) for day in (tmp_path / "out" / "snapshots").glob("day=*")})
    same = {day for day in written[1] if written[1][day] == written[2][day]}
    assert same == {"day=2026-11-01", "day=2026-11-02"}


def test_feed_stream_equals_batch(spark, sf_small, tmp_path):
    src = os.path.join(sf_small, "manga_updates.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    split_files(src, str(inbox), "manga_updates", 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = start_feed_stream(stream_table(spark, str(inbox), "manga_updates", 1), out, ckpt, n=10)
    q.awaitTermination()
    expected = personalize.feed_snapshots(load(spark, sf_small, "manga_updates"), n=10)
    assert rows_of_spark(read_snapshots(spark, out)) == rows_of_spark(expected)
