"""Loading batches into stored tables by replace, append or merge.

A :class:`TableStore` keeps the tables of one dataset as Parquet under a root
folder, registered in the session catalog. Replace writes the new rows to a
fresh folder before the table's name points there, so a table can be rebuilt
from a query that reads its previous rows. Append adds files to the table's
folder and widens the table's schema when a batch brings a new column.

A merged table is partitioned by a hash of its key. A merge reads only the
partitions that hold a key of the batch and replaces them by Spark's dynamic
partition overwrite; all others keep their files, so a small batch costs
little however large the table is.

Merges are version-aware: a stored row is replaced only by an incoming row
with the same key and an equal or newer version, so merging a batch a second
time, or an older batch after a newer one, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.sinks.warehouse import create_database, create_partitioned_table, replace_partitions

FOLDER_COLUMN = "key_folder"


class MergeKeyError(ValueError):
    """A merge was asked without a usable primary key."""


def _quoted(db: str, name: str) -> str:
    return f"`{db}`.`{name}`"


class TableStore:
    """Tables of one dataset under ``root``, named in catalog database ``database``.

    ``key_folders`` is the number of folders of a merged table. Choose it so that
    a folder holds a few files; it stays the same for as long as the table lives.
    """

    def __init__(self, spark: SparkSession, root: str, database: str, key_folders: int = 32):
        self.spark = spark
        self.key_folders = key_folders
        self.root = root.rstrip("/")
        self.database = database
        create_database(spark, database)

    @classmethod
    def fresh(cls, spark: SparkSession, root: str, prefix: str) -> "TableStore":
        """A store with its own catalog database named after its (fresh) root folder,
        so a run always starts from empty tables."""
        dataset = f"{prefix}_{root.rstrip('/').rsplit('/', 1)[-1]}".replace("-", "_")
        return cls(spark, root, dataset)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str, folders: list[int] | None = None) -> DataFrame:
        """The table's rows; of a merged table, only those in ``folders`` if given."""
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        table = self.spark.table(_quoted(self.database, name))
        if folders is not None:
            table = table.filter(F.col(FOLDER_COLUMN).isin(folders))
        return table.drop(FOLDER_COLUMN)

    def is_merged(self, name: str) -> bool:
        """Whether the table exists and is partitioned by its key."""
        if not self.exists(name):
            return False
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {_quoted(self.database, name)}").collect()
        folders = {int(r.value) for r in properties if r.key == FOLDER_COLUMN}
        if folders - {self.key_folders}:
            raise ValueError(f"table {name!r} has {folders.pop()} key folders, not {self.key_folders}")
        return bool(folders)

    def touched_folders(self, name: str, keys: DataFrame, key: str) -> list[int] | None:
        """The folders of a merged table in which ``keys`` belong; None if the table has no such folders."""
        if not self.is_merged(name):
            return None
        return sorted(r[0] for r in keys.select(self._folder(key)).distinct().collect())

    def _folder(self, key: str):
        return F.pmod(F.xxhash64(key), F.lit(self.key_folders)).cast("int").alias(FOLDER_COLUMN)

    def replace_folders(self, name: str, df: DataFrame, key: str, folders: list[int] | None = None) -> DataFrame:
        """Make ``df`` the only rows of the table's ``folders`` (None: of the whole table)."""
        filed = df.select("*", self._folder(key))
        if folders is None:
            filed = filed.checkpoint()  # it may come from the table that is dropped
            create_partitioned_table(self.spark, self.database, name, filed.schema, [FOLDER_COLUMN], f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}")
            self.spark.sql(f"ALTER TABLE {_quoted(self.database, name)} SET TBLPROPERTIES ('{FOLDER_COLUMN}' = '{self.key_folders}')")
            folders = []
        touched = self.spark.createDataFrame([(n,) for n in folders], f"{FOLDER_COLUMN} int")
        replace_partitions(filed, self.database, name, touched)
        return self.read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Make ``df`` the table's only rows."""
        location = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(location)
        self.spark.sql(f"DROP TABLE IF EXISTS {_quoted(self.database, name)}")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        self.spark.sql(f"CREATE TABLE {_quoted(self.database, name)} ({ddl}) USING parquet LOCATION '{location}'")
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df``, keeping every stored row; a new column is NULL in older rows.

        A merged table takes new rows by merging alone.
        """
        if not self.exists(name):
            return self.replace(name, df)
        if self.is_merged(name):
            raise ValueError(f"table {name!r} is merged on a key; appending could repeat keys")
        stored = self.read(name)
        new_cols = [f for f in df.schema.fields if f.name not in stored.columns]
        if new_cols:
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_cols)
            self.spark.sql(f"ALTER TABLE {_quoted(self.database, name)} ADD COLUMNS ({ddl})")
            stored = self.read(name)
        aligned = df.select(
            *[
                (F.col(f"`{c}`") if c in df.columns else F.lit(None)).cast(stored.schema[c].dataType).alias(c)
                for c in stored.columns
            ]
        )
        aligned.write.mode("append").insertInto(_quoted(self.database, name))
        return self.read(name)


def batch_ids(df: DataFrame, batch_col: str) -> list:
    """The distinct batch ids, ascending (a small list: one entry per batch)."""
    return [r[0] for r in df.select(batch_col).distinct().orderBy(batch_col).collect()]


def batch_schemas(df: DataFrame, batch_col: str) -> dict[object, list[str]]:
    """Per batch, the columns that carry a value in at least one row.

    A load tool infers a batch's schema from its records, so a field that is
    NULL throughout a batch did not arrive with it.
    """
    counts = df.groupBy(batch_col).agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns if c != batch_col])
    out = {}
    for r in counts.collect():
        out[r[batch_col]] = [batch_col if c == batch_col else c for c in df.columns if c == batch_col or r[c] > 0]
    return out


def check_key(df: DataFrame, key: str | None) -> str:
    if not key:
        raise MergeKeyError("a merge needs a primary key")
    if key not in df.columns:
        raise MergeKeyError(f"batch has no key column {key!r}")
    return key


def latest_per_key(df: DataFrame, key: str, version: str, then: list[str] | None = None) -> DataFrame:
    """One row per key: the greatest version, then the greatest of the ``then`` columns;
    remaining ties are broken by a hash of the whole row, so the survivor is the
    same on every run. ``row_number() == 1`` lets Spark keep one row per key in
    each task before the shuffle."""
    order = [F.col(version).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in then or []]]
    w = Window.partitionBy(key).orderBy(*order, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def incoming_winners(stored: DataFrame | None, incoming: DataFrame, key: str, version: str) -> DataFrame:
    """Keys of ``incoming`` whose version is at least the stored one (or that are new)."""
    inc = incoming.select(key, F.col(version).alias("__inc"))
    if stored is None:
        return inc.select(key)
    cur = stored.select(key, F.col(version).alias("__cur"))
    return (
        inc.join(cur, key, "left")
        .filter(F.col("__cur").isNull() | (F.col("__inc") >= F.col("__cur")))
        .select(key)
    )


def merge_rows(stored: DataFrame | None, incoming: DataFrame, key: str, winners: DataFrame) -> DataFrame:
    """Stored rows whose key did not win, plus the incoming rows of winning keys."""
    new = incoming.join(winners, key, "left_semi").select(*incoming.columns)
    if stored is None:
        return new
    kept = stored.join(winners, key, "left_anti").select(*stored.columns)
    return kept.unionByName(new, allowMissingColumns=True)


def merge_table(store: TableStore, name: str, batch: DataFrame, key: str | None, version: str) -> DataFrame:
    """Upsert ``batch`` into table ``name`` on ``key``; rows of other keys stay."""
    key = check_key(batch, key)
    return merge_nested(store, name, latest_per_key(batch, key, version), {}, key, version)


def merge_nested(
    store: TableStore,
    name: str,
    root: DataFrame,
    children: dict[str, DataFrame],
    key: str,
    version: str,
) -> DataFrame:
    """Upsert root rows and replace the children of every merged key.

    ``root`` holds one row per key already; ``children`` maps a child table
    suffix to rows keyed by ``key``. A merged key loses all its stored
    children before its new ones are added, so a list that shrank or emptied
    leaves no stale rows. Only the key folders of merged keys are rewritten.
    """
    key = check_key(root, key)
    stored = store.read(name, store.touched_folders(name, root, key)) if store.exists(name) else None
    # The winning keys decide the root and every child table; a reliable
    # checkpoint fixes them once, cut from the tables being replaced.
    winners = incoming_winners(stored, root, key, version).checkpoint(eager=True)
    for table, rows in {name: root, **{f"{name}__{suffix}": rows for suffix, rows in children.items()}}.items():
        touched = store.touched_folders(table, winners, key)
        if touched == []:
            continue
        old = store.read(table, touched) if store.exists(table) else None
        merged = merge_rows(old, rows, key, winners)
        store.replace_folders(table, merged, key, touched)
    return store.read(name)
