"""Loading nested ride documents and rider profiles, batch by batch.

Ride documents are normalised into a ``rides`` table of flattened scalar
fields and two child tables, ``rides__passengers`` and ``rides__stops``, one
row per list element keyed by the ride's ``record_hash`` and the element's
position. Batches are loaded by replace (each batch replaces all three
tables) or by merge on ``record_hash`` (a merged ride replaces its stored row
and all its children). Rider profiles are loaded by replace, append (a column
that appears later is NULL in older rows), merge on id, or appended to a
history partitioned by batch from which each rider's current version is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import session
from tripmart.functions.naming import snake_case_columns
from tripmart.operators.loading import (
    TableStore,
    batch_ids,
    batch_schemas,
    latest_per_key,
    merge_nested,
    merge_table,
)
from tripmart.operators.nested import child_table, flatten_structs, promote_timestamps

RIDE_KEY = "record_hash"
RIDE_VERSION = "batch_id"
# Within one batch the latest extraction of a ride wins.
RIDE_THEN = ["extracted_at"]
RIDE_CHILDREN = {"passengers": "passengers", "stops": "Stops"}
RIDER_KEY = "id"
RIDER_VERSION = "batch_no"


def ride_children(docs: DataFrame) -> dict[str, DataFrame]:
    return {name: child_table(docs, RIDE_KEY, col) for name, col in RIDE_CHILDREN.items()}


class RideLoader:
    """Loads ride document batches into the rides tables of one store."""

    def __init__(self, store: TableStore, name: str = "rides"):
        self.store = store
        self.name = name

    def replace(self, docs: DataFrame) -> DataFrame:
        """Replace the root and both child tables with this batch."""
        out = self.store.replace(self.name, flatten_structs(docs))
        for suffix, rows in ride_children(docs).items():
            self.store.replace(f"{self.name}__{suffix}", rows)
        return out

    def merge(self, docs: DataFrame) -> DataFrame:
        """Merge this batch on ``record_hash``; a merged ride's children are replaced too."""
        then = [c for c in RIDE_THEN if c in docs.columns]
        one = latest_per_key(docs, RIDE_KEY, RIDE_VERSION, then) if RIDE_KEY in docs.columns else docs
        return merge_nested(self.store, self.name, flatten_structs(one), ride_children(one), RIDE_KEY, RIDE_VERSION)

    def child(self, suffix: str) -> DataFrame:
        return self.store.read(f"{self.name}__{suffix}")


def _store(spark: SparkSession, job: str) -> TableStore:
    """A fresh dataset for one run of ``job``: its own folder and catalog database,
    so each run loads its batches into empty tables."""
    session.prepare(spark)
    return TableStore.fresh(spark, session.run_folder(spark, job), session.database(spark))


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.read_table(session.prepare(spark), tables_dir, "ride_documents")


def load_batches(docs: DataFrame, loader, how: str) -> DataFrame:
    """Load each batch in ascending batch order with ``how`` ('replace' or 'merge')."""
    out = None
    for b in batch_ids(docs, RIDE_VERSION):
        out = getattr(loader, how)(docs.filter(F.col(RIDE_VERSION) == b))
    return out


def merged_rides(spark: SparkSession, tables_dir: str, one_at_a_time: bool = False) -> RideLoader:
    """Merge every ride batch into an empty rides dataset.

    Because merges are version-aware, merging all pending batches at once
    stores exactly what merging them one by one in batch order stores, with
    one pass over the data instead of one per batch.
    """
    loader = RideLoader(_store(spark, "rides-merge"))
    docs = _documents(spark, tables_dir)
    if one_at_a_time:
        load_batches(docs, loader, "merge")
    else:
        loader.merge(docs)
    return loader


def run_rides_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride documents flattened: one column per struct leaf, lists left to child tables."""
    return flatten_structs(_documents(spark, tables_dir))


def run_rides_promote_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened rides with text columns that hold times turned into timestamps."""
    return promote_timestamps(flatten_structs(_documents(spark, tables_dir)))


def run_rides_load_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride batches loaded with replace; the final root table."""
    loader = RideLoader(_store(spark, "rides-replace"))
    return load_batches(_documents(spark, tables_dir), loader, "replace")


def run_rides_merge_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride batches merged on record_hash; the final root table."""
    return merged_rides(spark, tables_dir).store.read("rides")


def run_ride_passengers_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger child table after merging all ride batches."""
    return merged_rides(spark, tables_dir).child("passengers")


def run_ride_stops_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop child table after merging all ride batches."""
    return merged_rides(spark, tables_dir).child("stops")


def ride_status_history(docs: DataFrame) -> DataFrame:
    """Each ride's payment status over time: one row per period in which it stayed the same.

    A ride's status in a batch is that of its latest extraction, or the greatest
    text if those tie. A period runs from the first batch that brought the
    status to the first batch that brought another; the last one is current.
    """
    in_batch = docs.groupBy(RIDE_KEY, RIDE_VERSION).agg(
        F.max(F.struct("extracted_at", F.col("Payment.status").alias("status")))["status"].alias("status")
    )
    by_batch = Window.partitionBy(RIDE_KEY).orderBy(RIDE_VERSION)
    starts = in_batch.select(
        "*", F.row_number().over(by_batch).alias("__nth"), F.lag("status").over(by_batch).alias("__before")
    ).filter((F.col("__nth") == 1) | ~F.col("status").eqNullSafe(F.col("__before")))
    next_from = F.lead(RIDE_VERSION).over(by_batch)
    return starts.select(
        RIDE_KEY,
        F.row_number().over(by_batch).alias("version"),
        "status",
        F.col(RIDE_VERSION).alias("valid_from_batch"),
        next_from.alias("valid_to_batch"),
        next_from.isNull().alias("is_current"),
    )


def run_ride_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail of each ride's payment status, stored as a table."""
    return _store(spark, "ride-status").replace("ride_status_history", ride_status_history(_documents(spark, tables_dir)))


def rejoin_children(rides: DataFrame, passengers: DataFrame, stops: DataFrame) -> DataFrame:
    """Left-join rides to passengers and to stops on the ride key; children multiply."""
    p = passengers.select(
        RIDE_KEY,
        F.col("position").alias("passenger_position"),
        F.col("name").alias("passenger_name"),
        F.col("rating").alias("passenger_rating"),
    )
    s = stops.select(
        RIDE_KEY, F.col("position").alias("stop_position"), F.col("lon").alias("stop_lon"), F.col("lat").alias("stop_lat")
    )
    return (
        rides.select(RIDE_KEY, "payment__status")
        .join(p, RIDE_KEY, "left")
        .join(s, RIDE_KEY, "left")
        .select(
            RIDE_KEY,
            "payment__status",
            "passenger_position",
            "passenger_name",
            "passenger_rating",
            "stop_position",
            "stop_lon",
            "stop_lat",
        )
    )


def run_rides_rejoin_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rides rejoined to their passengers and stops."""
    loader = merged_rides(spark, tables_dir)
    return rejoin_children(loader.store.read("rides"), loader.child("passengers"), loader.child("stops"))


def rider_batches(raw: DataFrame) -> list[tuple[object, DataFrame]]:
    """Rider batches in ascending order, each with the columns that arrived with it, snake-cased."""
    schemas = batch_schemas(raw, "batch_no")
    return [(b, snake_case_columns(raw.filter(F.col("batch_no") == b).select(*schemas[b]))) for b in sorted(schemas)]


def _riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.read_table(session.prepare(spark), tables_dir, "rider_batches")


RIDER_COLUMNS = ["batch_no", "id", "name", "age", "city", "occupation"]


def _rider_columns(df: DataFrame, order: list[str]) -> DataFrame:
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in order])


def run_riders_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rider batches loaded with replace; the final table."""
    store = _store(spark, "riders-replace")
    out = None
    for _, batch in rider_batches(_riders(spark, tables_dir)):
        out = store.replace("riders", batch)
    return _rider_columns(out, RIDER_COLUMNS)


def run_riders_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rider batches appended; a later column is NULL in earlier rows."""
    store = _store(spark, "riders-append")
    out = None
    for _, batch in rider_batches(_riders(spark, tables_dir)):
        out = store.append("riders", batch)
    return _rider_columns(out, RIDER_COLUMNS)


def run_riders_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rider batches merged on id; one row per rider from its latest batch."""
    store = _store(spark, "riders-merge")
    out = None
    for _, batch in rider_batches(_riders(spark, tables_dir)):
        out = merge_table(store, "riders", batch, RIDER_KEY, RIDER_VERSION)
    return _rider_columns(out, ["id", "batch_no", "name", "age", "city", "occupation"])


def current_versions(history: DataFrame) -> DataFrame:
    """Each rider's latest version and the number of batches that held it."""
    counts = history.groupBy(RIDER_KEY).agg(F.count_distinct(RIDER_VERSION).alias("versions"))
    latest = latest_per_key(history, RIDER_KEY, RIDER_VERSION)
    return latest.join(counts, RIDER_KEY).select(
        RIDER_KEY,
        F.col(RIDER_VERSION).cast("bigint").alias("current_batch_no"),
        "versions",
        "name",
        "age",
        "city",
        "occupation",
    )


def run_riders_current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-only rider history by batch, and each rider's current version."""
    session.prepare(spark)
    root = session.run_folder(spark, "riders-history")
    for _, batch in rider_batches(_riders(spark, tables_dir)):
        _rider_columns(batch, RIDER_COLUMNS).write.mode("append").partitionBy("batch_no").parquet(f"{root}/history")
    history = spark.read.parquet(f"{root}/history")
    return current_versions(history)


# Oracle SQL (DuckDB dialect, raw tables as views).
RIDES_FLATTEN_SQL = """
SELECT batch_id, extracted_at, vendor_name, record_hash, "time".pickup AS time__pickup, "time".dropoff AS time__dropoff,
       Trip_Distance AS trip_distance, coordinates."start".lon AS coordinates__start__lon,
       coordinates."start".lat AS coordinates__start__lat, coordinates."end".lon AS coordinates__end__lon,
       coordinates."end".lat AS coordinates__end__lat, Rate_Code AS rate_code, CAST(store_and_forward AS VARCHAR) AS store_and_forward,
       Payment."type" AS payment__type, Payment.amt AS payment__amt, Payment.surcharge AS payment__surcharge,
       CAST(Payment.mta_tax AS VARCHAR) AS payment__mta_tax, Payment.tip AS payment__tip, Payment.tolls AS payment__tolls,
       Payment.status AS payment__status, Passenger_Count AS passenger_count
FROM ride_documents
"""

RIDES_PROMOTE_TIMESTAMPS_SQL = f"""
SELECT * REPLACE (CAST(time__pickup AS TIMESTAMP) AS time__pickup, CAST(time__dropoff AS TIMESTAMP) AS time__dropoff)
FROM ({RIDES_FLATTEN_SQL})
"""

RIDES_LOAD_REPLACE_SQL = f"SELECT * FROM ({RIDES_FLATTEN_SQL}) WHERE batch_id = (SELECT MAX(batch_id) FROM ride_documents)"

_LATEST_RIDE_DOCS = """
SELECT * FROM (
  SELECT d.*, ROW_NUMBER() OVER (PARTITION BY record_hash ORDER BY batch_id DESC, extracted_at DESC) AS rn
  FROM ride_documents d
) WHERE rn = 1
"""

RIDES_MERGE_NESTED_SQL = f"""
WITH f AS ({RIDES_FLATTEN_SQL})
SELECT DISTINCT * FROM f WHERE (record_hash, batch_id, extracted_at) IN (
  SELECT record_hash, batch_id, extracted_at FROM ({_LATEST_RIDE_DOCS})
)
"""

RIDE_PASSENGERS_MERGED_SQL = f"""
SELECT record_hash, CAST(u.pos - 1 AS INTEGER) AS position, u.p.name AS name, u.p.rating AS rating
FROM ({_LATEST_RIDE_DOCS}) d, LATERAL (SELECT UNNEST(d.passengers) AS p, generate_subscripts(d.passengers, 1) AS pos) u
"""

RIDE_STOPS_MERGED_SQL = f"""
SELECT record_hash, CAST(u.pos - 1 AS INTEGER) AS position, u.s.lon AS lon, u.s.lat AS lat
FROM ({_LATEST_RIDE_DOCS}) d, LATERAL (SELECT UNNEST(d.Stops) AS s, generate_subscripts(d.Stops, 1) AS pos) u
"""

RIDES_REJOIN_CHILDREN_SQL = f"""
SELECT r.record_hash, r.Payment.status AS payment__status,
       p.position AS passenger_position, p.name AS passenger_name, p.rating AS passenger_rating,
       s.position AS stop_position, s.lon AS stop_lon, s.lat AS stop_lat
FROM ({_LATEST_RIDE_DOCS}) r
LEFT JOIN ({RIDE_PASSENGERS_MERGED_SQL}) p ON r.record_hash = p.record_hash
LEFT JOIN ({RIDE_STOPS_MERGED_SQL}) s ON r.record_hash = s.record_hash
"""

RIDE_STATUS_HISTORY_SQL = """
WITH in_batch AS (
  SELECT record_hash, batch_id, Payment.status AS status FROM ride_documents
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY record_hash, batch_id ORDER BY extracted_at DESC NULLS LAST, Payment.status DESC NULLS LAST) = 1
), changed AS (
  SELECT * FROM in_batch
  WINDOW ride AS (PARTITION BY record_hash ORDER BY batch_id)
  QUALIFY ROW_NUMBER() OVER ride = 1 OR status IS DISTINCT FROM LAG(status) OVER ride
)
SELECT record_hash, CAST(ROW_NUMBER() OVER ride AS INTEGER) AS version, status, batch_id AS valid_from_batch,
       LEAD(batch_id) OVER ride AS valid_to_batch, LEAD(batch_id) OVER ride IS NULL AS is_current
FROM changed
WINDOW ride AS (PARTITION BY record_hash ORDER BY batch_id)
"""

RIDERS_REPLACE_SQL = """
SELECT batch_no, ID AS id, Name AS name, Age AS age, City AS city, Occupation AS occupation
FROM rider_batches WHERE batch_no = (SELECT MAX(batch_no) FROM rider_batches)
"""

RIDERS_APPEND_SQL = """
SELECT batch_no, ID AS id, Name AS name, Age AS age, City AS city, Occupation AS occupation FROM rider_batches
"""

RIDERS_MERGE_SQL = """
SELECT DISTINCT ID AS id, batch_no, Name AS name, Age AS age, City AS city, Occupation AS occupation
FROM rider_batches WHERE (ID, batch_no) IN (SELECT ID, MAX(batch_no) FROM rider_batches GROUP BY 1)
"""

RIDERS_CURRENT_VERSIONS_SQL = """
SELECT DISTINCT r.ID AS id, r.batch_no AS current_batch_no, v.versions, r.Name AS name, r.Age AS age, r.City AS city,
       r.Occupation AS occupation
FROM rider_batches r
JOIN (SELECT ID, MAX(batch_no) AS b, COUNT(DISTINCT batch_no) AS versions FROM rider_batches GROUP BY 1) v
  ON r.ID = v.ID AND r.batch_no = v.b
"""
