"""A versioned Parquet table store with all-or-none publishing.

Plain Parquet has no transactions, and Spark cannot overwrite a path that
the same plan reads. So every write goes to a new folder
``<root>/<table>/v=<commit>``, and a table only changes when a commit record
naming its new folder lands in ``<root>/_commits``. A group of tables is
published by one record, so readers see all of the new versions or none;
a failed write leaves no record and the previous version stays current.
One writer per store is assumed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

def _commit_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Tables under ``root``, each read at its latest committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, str] | None = None
        self._schemas: dict[str, str] = {}

    # -- commit log
    #
    # A commit record is one small JSON file, written under a hidden name and
    # renamed into ``_commits`` (an atomic step on HDFS and local disks). The
    # records are a few hundred bytes each, so they go straight through the
    # session's Hadoop file system instead of a Spark job.
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(conf), jpath

    def _records(self) -> list[dict]:
        fs, folder = self._fs(f"{self.root}/_commits")
        if not fs.exists(folder):
            return []
        out = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if not name.endswith(".json"):
                continue
            stream = fs.open(status.getPath())
            try:
                reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                    self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
                )
                text = []
                line = reader.readLine()
                while line is not None:
                    text.append(line)
                    line = reader.readLine()
            finally:
                stream.close()
            out.extend(json.loads("\n".join(text))["entries"])
        return out

    def current(self, refresh: bool = False) -> dict[str, str]:
        """``{table: location}`` of the latest committed versions.

        The log is read once per instance (this instance's own commits keep
        the map up to date); ``refresh`` re-reads it.
        """
        if self._known is None or refresh:
            latest: dict[str, tuple[str, str, str | None]] = {}
            for e in self._records():
                name, loc, cid = e.get("table_name"), e.get("location"), e["commit_id"]
                if name and loc and (name not in latest or cid > latest[name][0]):
                    latest[name] = (cid, loc, e.get("schema"))
            self._known = {name: loc for name, (_, loc, _) in latest.items()}
            self._schemas = {loc: schema for _, loc, schema in latest.values() if schema}
        return dict(self._known)

    def _load(self, location: str) -> DataFrame:
        """Read a stored version, with its recorded schema when there is one
        (which spares Spark a job to infer it from the files)."""
        schema = self._schemas.get(location)
        reader = self.spark.read
        if schema:
            reader = reader.schema(T.StructType.fromJson(json.loads(schema)))
        return reader.parquet(location)

    def exists(self, name: str) -> bool:
        return name in self.current()

    def read(self, name: str) -> DataFrame:
        """The latest committed version of table ``name``."""
        loc = self.current().get(name)
        if loc is None:
            raise KeyError(f"table {name} has no committed version under {self.root}")
        return self._load(loc)

    def read_or_none(self, name: str) -> DataFrame | None:
        loc = self.current().get(name)
        return None if loc is None else self._load(loc)

    # -- writes
    def _write(self, name: str, df: DataFrame, commit: str) -> str:
        loc = f"{self.root}/{name}/v={commit}"
        df.write.mode("errorifexists").parquet(loc)
        self._schemas[loc] = df.schema.json()
        return loc

    def _record(self, entries: Iterable[tuple[str, str]], commit: str, tag: str | None) -> None:
        rows = [
            {
                "commit_id": commit,
                "table_name": name,
                "location": loc,
                "schema": self._schemas.get(loc),
                "tag": tag,
            }
            for name, loc in entries
        ] or [{"commit_id": commit, "table_name": None, "location": None, "tag": tag}]
        body = json.dumps({"entries": rows}).encode("utf-8")
        fs, hidden = self._fs(f"{self.root}/_commits/.{commit}.json.tmp")
        _, final = self._fs(f"{self.root}/_commits/{commit}.json")
        stream = fs.create(hidden, False)
        try:
            stream.write(bytearray(body))
        finally:
            stream.close()
        if not fs.rename(hidden, final):
            raise OSError(f"could not publish commit {commit} under {self.root}")

    def publish(self, tables: dict, tag: str | None = None) -> dict[str, str]:
        """Write every table, then commit them together. Returns locations.

        A value may also be a function of the tables written so far in this
        call (``{name: DataFrame}``, read back from their new folders), so a
        derived table is computed from stored data rather than recomputed
        from the lineage of its input.
        """
        self.current()
        commit = _commit_id()
        locations: dict[str, str] = {}
        written: dict[str, DataFrame] = {}
        items = list(tables.items())
        for i, (name, value) in enumerate(items):
            df = value(written) if callable(value) else value
            locations[name] = self._write(name, df, commit)
            if any(callable(v) for _, v in items[i + 1 :]):
                written[name] = self._load(locations[name])
        self._record(locations.items(), commit, tag)
        self._known.update(locations)
        return locations

    def full_refresh(self, name: str, batch: DataFrame, skip_if_empty: bool = True) -> bool:
        """Replace table ``name`` with ``batch``; an empty batch keeps the
        stored rows (when any are stored). Returns True if replaced.

        The batch is written once to its new folder and the emptiness check
        reads that copy, so the batch's plan never runs twice.
        """
        self.current()
        commit = _commit_id()
        location = self._write(name, batch, commit)
        if skip_if_empty and self.exists(name) and self._load(location).isEmpty():
            return False
        self._record([(name, location)], commit, None)
        self._known[name] = location
        return True

    def refresh_group(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Recompute a group of tables and publish all of them or none."""
        return self.publish(tables)

    def register_views(self, names: Iterable[str] | None = None) -> list[str]:
        """Register the latest version of each table as a temporary view."""
        current = self.current()
        chosen = list(names) if names is not None else sorted(current)
        for name in chosen:
            self._load(current[name]).createOrReplaceTempView(name)
        return chosen

    def sql(self, query: str, params: dict | None = None) -> DataFrame:
        """Run parameterised SQL (``:name`` markers) over the stored tables."""
        self.register_views()
        return self.spark.sql(query, args=params or {})
