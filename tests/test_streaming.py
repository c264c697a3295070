"""Streams on small arrivals that the tests write."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tripmart import session
from tripmart.operators.loading import TableStore
from tripmart.streaming import landing, paged_api


def put_page(root: Path, feed: int, page: int, body: str) -> None:
    folder = root / f"feed_id={feed}" / f"page_no={page}"
    folder.mkdir(parents=True)
    (folder / "body.txt").write_text(body)


def one_record(vendor: str) -> str:
    return json.dumps([{"vendor_name": vendor}])


def test_page_stream_resumes_with_new_pages_and_ends_at_an_empty_one(spark, tmp_path):
    session.prepare(spark)
    pages, out = tmp_path / "pages", f"{tmp_path}/out"

    def load() -> list[tuple[int, int, str]]:
        paged_api.stream_api_pages(spark, str(pages), out, f"{tmp_path}/checkpoint")
        rows = landing.read_stream_output(spark, f"{out}/records").collect()
        return sorted((r.feed_id, r.page_no, r.vendor_name) for r in rows)

    for feed, page in ((1, 1), (1, 2), (2, 1), (2, 3)):
        put_page(pages, feed, page, one_record(f"v{page}"))
    first = load()
    assert first == [(1, 1, "v1"), (1, 2, "v2"), (2, 1, "v1")]  # page 2 of feed 2 is missing
    put_page(pages, 1, 3, one_record("v3"))
    put_page(pages, 1, 4, "[ ]\n")
    put_page(pages, 1, 5, "stale, and not even JSON")
    put_page(pages, 2, 2, one_record("v2"))
    second = load()
    assert second == sorted([*first, (1, 3, "v3"), (2, 2, "v2"), (2, 3, "v3")])
    added = spark.read.parquet(f"{out}/records").filter("batch = 1")
    assert sorted((r.feed_id, r.page_no) for r in added.collect()) == [(1, 3), (2, 2), (2, 3)]
    put_page(pages, 1, 6, one_record("after the end"))
    assert load() == second


def test_page_positions_are_found_without_fetching(tmp_path):
    class Unread(paged_api.FolderPages):
        def fetch(self, feed, page):
            pytest.fail("a page was fetched to find the position")

    for page in range(1, 251):
        put_page(tmp_path, 7, page, "[]")
    reader = paged_api.PagedApiStreamReader(Unread(str(tmp_path)))
    latest = reader.latestOffset()
    assert latest == {"7": 250}
    assert [(p.first, p.last) for p in reader.partitions({"7": 20}, latest)] == [(21, 120), (121, 220), (221, 250)]
    assert reader.partitions(latest, reader.latestOffset()) == []


def test_a_store_that_only_fetches_is_read_and_resumed(spark, tmp_path):
    class Answers(paged_api.PageStore):
        """Made-up API: any page number gets an answer, an empty list beyond the end; feed 3 has no records."""

        def __init__(self, last: dict[int, int]):
            self.last = last

        def feeds(self):
            return list(self.last)

        def fetch(self, feed, page):
            return json.dumps([{"vendor_name": f"v{page}"}]) if page <= self.last[feed] else "[]"

    session.prepare(spark)
    assert sorted((r.feed_id, r.page_no) for r in paged_api.read_api_pages(spark, Answers({1: 2, 3: 0})).collect()) == [(1, 1), (1, 2)]
    for last in ({1: 5, 2: 130, 3: 0}, {1: 9, 2: 130, 3: 1}):
        paged_api.stream_api_pages(spark, Answers(last), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        rows = landing.read_stream_output(spark, f"{tmp_path}/out/records").collect()
        assert sorted((r.feed_id, r.page_no) for r in rows) == [(feed, page) for feed, pages in last.items() for page in range(1, pages + 1)]


@pytest.mark.parametrize("known", [0, 1, 4])
def test_the_last_page_takes_few_fetches(known):
    class Counted(paged_api.PageStore):
        fetched = 0

        def fetch(self, feed, page):
            self.fetched += 1
            return "[1]" if page <= feed else None

    for last in (*range(known, 40), 1_000_000):
        store = Counted()
        assert store.last_page(last, known) == last
        assert store.fetched <= 42


def test_lines_of_one_file_are_numbered_across_tasks(spark, tmp_path):
    session.prepare(spark)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    (incoming / "a.jsonl").write_text("".join(f"not JSON {i}\n" for i in range(1, 5001)))
    (incoming / "b.jsonl").write_text("not JSON 1\n\nnot JSON 3")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "8k")
    try:
        landing.stream_ride_lines(spark, str(incoming), f"{tmp_path}/out", f"{tmp_path}/checkpoint", files_per_batch=2)
    finally:
        spark.conf.set(setting, before)
    rows = landing.read_stream_output(spark, f"{tmp_path}/out/quarantine").collect()
    assert len(rows) == 5002
    assert all(r.text == f"not JSON {r.line_no}" for r in rows)


def test_streams_into_one_target_keep_apart(spark, tmp_path):
    session.prepare(spark)
    for name, n in (("a", 3), ("b", 5)):
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.jsonl").write_text("not JSON\n" * n)
        landing.stream_ride_lines(spark, str(tmp_path / name), f"{tmp_path}/out", f"{tmp_path}/checkpoint-{name}")
    assert landing.read_stream_output(spark, f"{tmp_path}/out/quarantine").count() == 8


def test_small_files_share_a_micro_batch(spark, tmp_path, monkeypatch):
    session.prepare(spark)
    (tmp_path / "in").mkdir()
    for i in range(6):
        (tmp_path / "in" / f"{i}.jsonl").write_text("not JSON\n" * (i + 1))
    for limit, batches in ((1000, 1), (1, 6)):
        monkeypatch.setattr(landing, "BATCH_BYTES", limit)
        landing.stream_ride_lines(spark, str(tmp_path / "in"), f"{tmp_path}/out-{limit}", f"{tmp_path}/checkpoint-{limit}")
        rows = spark.read.parquet(f"{tmp_path}/out-{limit}/quarantine")
        assert rows.select("batch").distinct().count() == batches
        assert {(r.file_name, r.line_no) for r in rows.collect()} == {(f"{i}.jsonl", n + 1) for i in range(6) for n in range(i + 1)}


def test_ride_merges_survive_a_reset_checkpoint(spark, tmp_path):
    session.prepare(spark)

    def arrive(batch: int, ids: range) -> None:
        # Made-up rides without passengers or stops.
        rides = spark.range(ids.start, ids.stop).selectExpr(
            f"{batch}L AS batch_id", "concat('ride-', id) AS record_hash", f"named_struct('status', 'status {batch}') AS Payment",
            "CAST(array() AS array<struct<name:string,rating:double>>) AS passengers", "CAST(array() AS array<struct<lon:double,lat:double>>) AS Stops",
        )
        rides.coalesce(1).write.mode("append").parquet(f"{tmp_path}/incoming-{batch}")

    store = TableStore.fresh(spark, session.run_folder(spark, "test-reset"), "tripmart_test")
    # The second stream starts from an empty checkpoint at the first one's path, so its batches have the same ids.
    for batch, ids in ((1, range(9)), (2, range(5, 16))):
        arrive(batch, ids)
        schema = spark.read.parquet(f"{tmp_path}/incoming-{batch}").schema
        checkpoint = tmp_path / "checkpoint"
        if checkpoint.exists():
            checkpoint.rename(tmp_path / "old-checkpoint")
        landing.stream_ride_merges(spark, f"{tmp_path}/incoming-{batch}", schema, store, str(checkpoint))
    status = {r.record_hash: r.payment__status for r in store.read("rides").collect()}
    assert status == {f"ride-{i}": "status 1" if i < 5 else "status 2" for i in range(16)}
