"""A paged trip API as a streaming source, with the page number as its position.

The source reads each feed from page 1 upward. Its offset is the last page
known of each feed. Executors look for it, feed by feed, and
then fetch the pages between two offsets in short ranges and yield them raw.
The first empty page ends its feed: Spark finds it among the fetched pages, the
stream remembers it, and no record behind it is loaded.

Pages come from a ``PageStore``. An HTTP client only needs ``feeds`` and
``fetch``. ``FolderPages`` reads stored responses laid out as
``<root>/feed_id=<f>/page_no=<p>/*`` (one text file holding the body) and finds
the last page, the one before the first missing number, without opening any.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from tripmart.functions.strict_json import is_json
from tripmart.operators.relational import broadcast_if_small
from tripmart.plans.ingest import EMPTY_PAGE, feed_pages, page_records
from tripmart.streaming.landing import batch_folder

PAGE_SCHEMA = "feed_id bigint, page_no int, body string"
PAGES_PER_TASK = 100
BROADCAST_FEEDS = 1_000_000
POSITION_TASKS = 1_000


class PageStore:
    """The feeds of an API and their pages, numbered from 1."""

    def feeds(self) -> list[int]:
        raise NotImplementedError

    def fetch(self, feed: int, page: int) -> str | None:
        """The page body, or None when the page does not exist."""
        raise NotImplementedError

    def last_page(self, feed: int, known: int) -> int:
        """The last page with records, counted on from page ``known``.

        Pages ever further on are fetched until one is empty or missing, then the
        gap before it is halved, so a feed of a million pages takes forty fetches.
        """

        def holds_records(page: int) -> bool:
            body = self.fetch(feed, page)
            return body is not None and not re.match(EMPTY_PAGE, body)

        step = 1
        while holds_records(known + step):
            known, step = known + step, 2 * step
        end = known + step
        while end - known > 1:
            middle = (known + end) // 2
            known, end = (middle, end) if holds_records(middle) else (known, middle)
        return known


class FolderPages(PageStore):
    """Stored page responses in a folder: one sub-folder per feed and page."""

    def __init__(self, root: str):
        self.root = root[len("file:"):] if root.startswith("file:") else root

    def feeds(self) -> list[int]:
        if not os.path.isdir(self.root):
            return []
        return sorted(int(d.split("=", 1)[1]) for d in os.listdir(self.root) if d.startswith("feed_id="))

    def last_page(self, feed: int, known: int) -> int:
        """The last page before the first missing one, counted on from page ``known``; opens no page."""
        pages = {int(d.split("=", 1)[1]) for d in os.listdir(os.path.join(self.root, f"feed_id={feed}")) if d.startswith("page_no=")}
        while known + 1 in pages:
            known += 1
        return known

    def fetch(self, feed: int, page: int) -> str | None:
        """The page body, or None when the page does not exist."""
        folder = os.path.join(self.root, f"feed_id={feed}", f"page_no={page}")
        if not os.path.isdir(folder):
            return None
        parts = sorted(f for f in os.listdir(folder) if not f.startswith((".", "_")))
        if not parts:
            return None
        with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
            return fh.read().strip()


class PageRange(InputPartition):
    def __init__(self, feed: int, first: int, last: int):
        self.feed, self.first, self.last = feed, first, last


class PagedApiStreamReader(DataSourceStreamReader):
    def __init__(self, store: PageStore, found: dict[str, int] | None = None):
        self.store = store
        self.found = found
        self.latest: dict[str, int] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The last page of each feed by its number: as ``found`` before the start, or else as the store says now."""
        if self.found is not None:
            return self.found
        self.latest |= {str(feed): self.store.last_page(feed, self.latest.get(str(feed), 0)) for feed in self.store.feeds()}
        return dict(self.latest)

    def partitions(self, start: dict, end: dict) -> list[PageRange]:
        return [
            PageRange(int(feed), first, min(first + PAGES_PER_TASK - 1, last))
            for feed, last in end.items()
            for first in range(start.get(feed, 0) + 1, last + 1, PAGES_PER_TASK)
        ]

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            body = self.store.fetch(partition.feed, page)
            if body is None:
                raise RuntimeError(f"page {page} of feed {partition.feed} disappeared")
            yield (partition.feed, page, body)

    def commit(self, end: dict) -> None:
        return None


class PagedApiBatchReader(DataSourceReader):
    """Reads every feed from page 1 to its last page in one batch."""

    def __init__(self, store: PageStore, found: dict[str, int] | None = None):
        self.stream = PagedApiStreamReader(store, found)

    def partitions(self) -> list[PageRange]:
        return self.stream.partitions(self.stream.initialOffset(), self.stream.latestOffset())

    def read(self, partition: PageRange):
        return self.stream.read(partition)


class PagedApiDataSource(DataSource):
    """``spark.read`` or ``spark.readStream`` ``.format("paged_trip_api")``, for the store it was registered with.

    The option ``last_pages`` holds positions found before, as a JSON object; a
    stream with it ends there. Without it the store is asked on the driver.
    """

    store: PageStore

    @classmethod
    def name(cls) -> str:
        return "paged_trip_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def found(self) -> dict[str, int] | None:
        return json.loads(self.options["last_pages"]) if "last_pages" in self.options else None

    def reader(self, schema) -> PagedApiBatchReader:
        return PagedApiBatchReader(self.store, self.found())

    def streamReader(self, schema) -> PagedApiStreamReader:
        return PagedApiStreamReader(self.store, self.found())


def register(spark: SparkSession, store: PageStore) -> None:
    """Register the source for a store; this module travels to the Python workers by value."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(type("StoredPages", (PagedApiDataSource,), {"store": store}))


def find_last_pages(spark: SparkSession, store: PageStore) -> str:
    """The last page of every feed as a JSON object. Executors ask the store; the driver gets two numbers for each feed."""
    feeds = store.feeds()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = [store.last_page(feed, 0) for feed in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(last, pa.int64())], ["feed_id", "last"])

    listed = spark.createDataFrame([(feed,) for feed in feeds], "feed_id bigint")
    spread = listed.repartition(max(1, min(len(feeds), POSITION_TASKS)))
    return json.dumps({str(r.feed_id): r.last for r in spread.mapInArrow(look, "feed_id bigint, last bigint").collect()})


def as_store(pages: str | PageStore) -> PageStore:
    return FolderPages(pages) if isinstance(pages, str) else pages


def checked_records(pages: DataFrame) -> DataFrame:
    """Records of raw pages; a body that is not a JSON array fails the stream."""
    ok = is_json(F.col("body"), "ARRAY")
    guarded = pages.withColumn(
        "body",
        F.when(ok, F.col("body")).otherwise(
            F.raise_error(F.concat(F.lit("page is not a JSON array: feed "), F.col("feed_id").cast("string"), F.lit(" page "), F.col("page_no").cast("string")))
        ),
    )
    return page_records(guarded)


def read_api_pages(spark: SparkSession, pages: str | PageStore) -> DataFrame:
    """All records of a page store, or of a folder of stored pages, read in one batch; a feed ends at its first empty page."""
    store = as_store(pages)
    register(spark, store)
    # Kept in the shared checkpoint folder, so that every range of pages is fetched once.
    fetched = spark.read.format(PagedApiDataSource.name()).option("last_pages", find_last_pages(spark, store)).load().checkpoint()
    return checked_records(feed_pages(fetched))


def stream_api_pages(spark: SparkSession, pages: str | PageStore, target: str, checkpoint: str) -> None:
    """Load what a page store, or a folder of stored pages, holds beyond the last run into ``<target>/records``, one folder per micro-batch.

    ``<target>/ends`` holds the empty pages met so far, in folders of the same
    kind, so a replayed micro-batch rewrites its own output only.
    """
    store = as_store(pages)
    register(spark, store)

    def write(batch: DataFrame, batch_id: int) -> None:
        fetched = batch.checkpoint()
        folder = batch_folder(spark, checkpoint, batch_id)
        empty = fetched.filter(F.col("body").rlike(EMPTY_PAGE)).groupBy("feed_id").agg(F.min("page_no").alias("end"))
        empty.write.mode("overwrite").parquet(f"{target}/ends/{folder}")
        ends = batch.sparkSession.read.schema("feed_id bigint, end int").parquet(f"{target}/ends").groupBy("feed_id").agg(F.min("end").alias("end"))
        kept = fetched.join(broadcast_if_small(ends, BROADCAST_FEEDS), "feed_id", "left").filter("end IS NULL OR page_no < end").drop("end")
        checked_records(kept).write.mode("overwrite").parquet(f"{target}/records/{folder}")

    arriving = spark.readStream.format(PagedApiDataSource.name()).option("last_pages", find_last_pages(spark, store)).load()
    q = arriving.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
