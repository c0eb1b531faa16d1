"""A folder of Parquet tables changed only through recorded commits.

Plain Parquet has no transactions, keys or MERGE, and overwriting a folder while reading it
destroys it. This store keeps every write append-only and makes it visible with a commit
record, which gives what the loads need and nothing more:

* several tables change together or not at all (a load writes all its data, then one record);
* a table can be replaced by a complete new version only after that version is written;
* a table stored in parts by time can have single parts rewritten, and readers of a time range
  open only the parts whose recorded range meets it;
* a stopped load leaves its partial files unreferenced, so readers never see them and a
  rerun starts from the last record;
* the record of loaded feed deliveries lives in the same commits, so resuming is exact.

Layout under ``root``: ``<table>/c=<commit id>/part-*.parquet`` for data and
``_commits/part-*.parquet`` for the records, one small file per commit. Table files are
never deleted; superseded versions stay until an operator removes them. Only intermediate
files a run stages under ``_staging/`` are removed, by that same run. One writer per
store at a time is assumed, as with any single-writer load.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import STAR_TABLES, TableSpec

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("kind", T.StringType()),          # 'append', 'replace' or 'remove'
    T.StructField("n_rows", T.LongType()),
    T.StructField("note", T.StringType()),
    T.StructField("first_time", T.TimestampNTZType()),     # range of the table's time key, if known
    T.StructField("last_time", T.TimestampNTZType()),
])


class TableStore:
    """Tables under ``root``; see the module docstring for the layout and guarantees."""

    def __init__(self, spark: SparkSession, root: str,
                 specs: dict[str, TableSpec] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = dict(STAR_TABLES if specs is None else specs)
        self._schemas: dict[str, T.StructType] = {n: s.schema for n, s in self.specs.items()}
        self._log_cache: list | None = None
        self._ranges: dict[str, tuple] = {}         # times of parts staged here, until they are recorded

    # -------------------------------------------------------------- commit records

    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def new_staging_dir(self) -> str:
        """A fresh folder for intermediate files of one run; see :meth:`drop_staging_dir`."""
        return f"{self.root}/_staging/{uuid.uuid4().hex}"

    def drop_staging_dir(self, path: str) -> None:
        """Remove a folder made by :meth:`new_staging_dir` in this run; nothing else."""
        if not path.startswith(f"{self.root}/_staging/"):
            raise ValueError(f"not a staging folder of this store: {path}")
        fs, p = self._fs_path(path)
        fs.delete(p, True)

    def log(self) -> list:
        """All commit records, oldest first (driver-side metadata, one row per table change)."""
        if self._log_cache is None:
            if self._exists(self._commits_path()):
                rows = (self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits_path())
                        .collect())
            else:
                rows = []
            self._log_cache = sorted(rows, key=lambda r: (r.seq, r.table_name))
        return self._log_cache

    def _next_seq(self) -> int:
        return max((r.seq for r in self.log()), default=0) + 1

    def commit(self, changes: Iterable[tuple[str, str | None, str, int]],
               note: str = "") -> int:
        """Record table changes at once: (table, commit id or None, kind, n_rows)."""
        seq = self._next_seq()
        rows = [(seq, t, cid, kind, int(n), note, *self._ranges.pop(cid, (None, None)))
                for t, cid, kind, n in changes]
        if not rows:
            rows = [(seq, "", None, "mark", 0, note, None, None)]
        records = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        records.coalesce(1).write.mode("append").parquet(self._commits_path())
        # The only writer knows what it just recorded: extend the cached log instead of
        # reading every commit file again.
        names = COMMIT_SCHEMA.fieldNames()
        self._log_cache = sorted([*self.log(), *(Row(**dict(zip(names, r))) for r in rows)],
                                 key=lambda r: (r.seq, r.table_name))
        return seq

    # -------------------------------------------------------------- reading

    def schema(self, table: str) -> T.StructType:
        return self._schemas[table]

    def _live(self, table: str) -> list:
        live: list = []
        for r in self.log():
            if r.table_name != table:
                continue
            if r.kind == "replace":
                live = []
            if r.kind == "remove":
                live = [part for part in live if part.commit_id != r.commit_id]
            elif r.commit_id:
                live.append(r)
        return live

    def live_commits(self, table: str) -> list[str]:
        return [r.commit_id for r in self._live(table)]

    def exists(self, table: str) -> bool:
        return any(r.table_name == table for r in self.log())

    def read(self, table: str, times: tuple | None = None) -> DataFrame:
        """The committed rows of ``table``; uncommitted files are never included.

        ``times`` (first, last) restricts the result to that range of the table's time key, and
        parts that lie outside it are not opened.
        """
        parts = self._live(table)
        if times is not None:
            first, last = times
            parts = [p for p in parts if p.first_time is None
                     or (first is not None and p.first_time <= last and p.last_time >= first)]
        rows = self.read_parts(table, [p.commit_id for p in parts])
        return rows if times is None else rows.where(F.col(self.specs[table].time_key).between(*times))

    def read_parts(self, table: str, commit_ids: list[str]) -> DataFrame:
        """The rows of single parts of ``table``, as ``live_commits`` names them."""
        schema = self.schema(table)
        if not commit_ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(self._data_path(table, c) for c in commit_ids))

    def stored_schema(self, table: str) -> T.StructType:
        """Names, types and key marks of ``table``'s columns as its files state them."""
        return self.spark.read.parquet(self._data_path(table, self.live_commits(table)[0])).schema

    def parts_with(self, table: str, keys: DataFrame) -> list[str]:
        """The parts that hold rows with any of ``keys`` (a column per key column of the table)."""
        found = (self.read(table).select(*keys.columns, F.col("_metadata.file_path").alias("path"))
                 .join(keys, keys.columns, "left_semi").select("path").distinct().collect())
        names = {r.path.rsplit("/c=", 1)[1] for r in found}
        return [c for c in self.live_commits(table) if c in names or any(n.startswith(c + "/") for n in names)]

    def has_note(self, note: str) -> bool:
        return any(r.note == note for r in self.log())

    def read_commit(self, table: str, commit_id: str) -> DataFrame:
        return self.spark.read.schema(self.schema(table)).parquet(self._data_path(table, commit_id))

    # -------------------------------------------------------------- writing

    def _data_path(self, table: str, commit_id: str) -> str:
        return f"{self.root}/{table}/c={commit_id}"

    def stage(self, table: str, df: DataFrame, count: bool = True) -> tuple[str, int]:
        """Write ``df`` as a new, not yet visible version part; returns (commit id, rows).

        With ``count=False`` the row count is not read back and -1 is returned.
        """
        if table not in self._schemas:
            self._schemas[table] = df.schema
        schema = self._schemas[table]
        cid = uuid.uuid4().hex
        path = self._data_path(table, cid)
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        out.write.mode("errorifexists").parquet(path)
        return cid, self._measure(table, cid) if count else -1

    def _measure(self, table: str, cid: str) -> int:
        """Rows of a staged part; the range of its times is kept for its commit record."""
        rows, key = self.read_parts(table, [cid]), getattr(self.specs.get(table), "time_key", None)
        if key is None:
            return rows.count()                     # reads only the footers of the files
        found = rows.agg(F.count("*").alias("n"), F.min(key).alias("first"), F.max(key).alias("last")).first()
        self._ranges[cid] = (found.first, found.last)
        return found.n

    def rewrite_parts(self, table: str, old: list[str], df: DataFrame, rows_per_part: int, note: str = "") -> list:
        """Put ``df`` in the place of the parts ``old``, as parts that follow each other in time.

        The new parts, one file each, are written completely before one commit record switches to
        them. Returns their records, by time. Rows at one time stay in one part; apart from that
        a part has about ``rows_per_part`` rows.
        """
        key, cid = self.specs[table].time_key, uuid.uuid4().hex
        df = df.select(*self.schema(table).fieldNames())
        parts = max(1, round(df.count() / rows_per_part))
        path = self._data_path(table, cid)
        df.repartitionByRange(parts, key).sortWithinPartitions(key).write.parquet(path)
        written = (self.spark.read.schema(self.schema(table)).parquet(path)
                   .groupBy(F.col("_metadata.file_name").alias("file"))
                   .agg(F.count("*").alias("n"), F.min(key).alias("first"), F.max(key).alias("last")).collect())
        changes = [(table, c, "remove", 0) for c in old]
        for r in written:
            self._ranges[f"{cid}/{r.file}"] = (r.first, r.last)
            changes.append((table, f"{cid}/{r.file}", "append", r.n))
        self.commit(changes, note=note)
        return sorted((p for p in self._live(table) if p.commit_id.startswith(cid)), key=lambda p: p.first_time)

    def create(self, tables: Iterable[str]) -> None:
        """Make each table exist and be empty, in one commit.

        Every table gets a file without rows that states its columns and marks its key.
        """
        changes = []
        for table in tables:
            cid, key = uuid.uuid4().hex, getattr(self.specs.get(table), "key", ())
            schema = T.StructType([T.StructField(f.name, f.dataType, metadata={"key": f.name in key})
                                   for f in self.schema(table).fields])
            self.spark.createDataFrame([], schema).coalesce(1).write.parquet(self._data_path(table, cid))
            changes.append((table, cid, "replace", 0))
        self.commit(changes, note="create")

    def append(self, table: str, df: DataFrame, note: str = "") -> int:
        cid, n = self.stage(table, df)
        self.commit([(table, cid, "append", n)], note=note)
        return n

    def replace(self, table: str, df: DataFrame, note: str = "") -> int:
        """Write a complete new version, then switch to it with one commit record."""
        cid, n = self.stage(table, df)
        self.commit([(table, cid, "replace", n)], note=note)
        return n

    def count(self, table: str) -> int:
        """Rows in ``table``, from the commit records when every live part was counted."""
        live = self._live(table)
        if all(r.n_rows is not None and r.n_rows >= 0 for r in live):
            return sum(r.n_rows for r in live)
        return self.read(table).count()
