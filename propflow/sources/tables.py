"""Path-based Parquet tables with atomic replacement, and the load log.

A table is a folder of immutable versions plus a commit folder.  Replacing
a table writes a complete new version first and then adds one small commit
file naming it; readers take the highest commit.  A failed or stopped write
therefore never changes what readers see, and the previous version stays
readable.  Control files go through the Hadoop FileSystem API, so the same
code runs on HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as _dt
import json
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from propflow import schemas


_CREATE_LOCK = threading.Lock()


class _FS:
    """Minimal access to the Hadoop FileSystem of a path."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def list_names(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def read_text(self, path: str) -> str:
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create ``path`` with ``text``; False when it already exists.

        The text is written under another name first, so a stop in between leaves no
        half-written file; any other failure is raised.  Creation is serialised inside the
        process: not every file system makes create-if-absent atomic, and concurrent jobs
        of one run may append log rows at the same moment.
        """
        fs, p = self._path(path)
        with _CREATE_LOCK:
            if fs.exists(p):
                return False
            draft = self._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_draft-{uuid.uuid4().hex}")
            stream = fs.create(draft, False)
            try:
                stream.write(bytearray(text.encode("utf-8")))
            finally:
                stream.close()
            if fs.rename(draft, p):
                return True
            fs.delete(draft, False)
            if fs.exists(p):  # created meanwhile by another process
                return False
            raise OSError(f"could not create {path}")


def now_ntz() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


class Store:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _FS(spark)

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> list[int]:
        out = []
        for n in self.fs.list_names(f"{self._table(name)}/_commits"):
            if n.endswith(".json") and n[:-5].isdigit():
                out.append(int(n[:-5]))
        return sorted(out)

    def _current(self, name: str, commits: list[int] | None = None) -> dict | None:
        commits = self._commits(name) if commits is None else commits
        if not commits:
            return None
        return json.loads(self.fs.read_text(f"{self._table(name)}/_commits/{commits[-1]:010d}.json"))

    def current_paths(self, name: str, commits: list[int] | None = None) -> list[str]:
        """The folders of the current version, or of the last of ``commits``."""
        body = self._current(name, commits)
        if body is None:
            return []
        return body.get("paths") or [body["path"]]

    def current_path(self, name: str) -> str | None:
        """The folder of the current version (its first part for appended tables)."""
        paths = self.current_paths(name)
        return paths[0] if paths else None

    def exists(self, name: str) -> bool:
        return bool(self.current_paths(name))

    def read(self, name: str, schema=None) -> DataFrame:
        paths = self.current_paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def write_version(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
                      sort_within: Sequence[str] = (), rebalance: bool = True) -> tuple[str, int]:
        """Write ``df`` as a new, not yet visible version; returns (path, rows).

        Without ``rebalance``, the rows of each partition value must lie together already.
        """
        path = f"{self._table(name)}/v-{uuid.uuid4().hex}"
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if partition_by and rebalance:
            # Brings each partition value together in few files; adaptive execution
            # splits large values over several tasks.
            out = out.hint("rebalance", *partition_by)
        if partition_by or sort_within:
            # Sorting inside each task keeps one file open at a time.
            out = out.sortWithinPartitions(*partition_by, *sort_within)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = int(obs.get["rows"])
        if partition_by and not rows:  # no partition was written, so keep at least the columns
            self.spark.createDataFrame([], df.schema).write.mode("append").parquet(path)
        return path, rows

    def commit(self, name: str, path: str, rows: int, append: bool = False) -> None:
        """Make ``path`` the current version of ``name``, or add it to the current one.

        When another commit comes first, the current version is read again, so overlapping
        appends all stay.
        """
        while True:
            commits = self._commits(name)
            paths = [*(self.current_paths(name, commits) if append else []), path]
            body = json.dumps({"path": paths[0], "paths": paths, "rows": rows,
                               "committed_at": now_ntz().isoformat()})
            seq = (commits[-1] + 1) if commits else 1
            if self.fs.create_text(f"{self._table(name)}/_commits/{seq:010d}.json", body):
                return

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
                sort_within: Sequence[str] = ()) -> int:
        """Write a new version and switch to it; returns its row count."""
        path, rows = self.write_version(name, df, partition_by, sort_within)
        self.commit(name, path, rows)
        return rows

    def append(self, name: str, df: DataFrame) -> int:
        """Add ``df``'s rows as a new part; earlier parts are kept, not rewritten."""
        path, rows = self.write_version(name, df)
        self.commit(name, path, rows, append=True)
        return rows

    def version(self, name: str) -> tuple[int, dict]:
        """The number and contents of the last commit; (0, {}) when there is none."""
        commits = self._commits(name)
        return (commits[-1], self._current(name, commits)) if commits else (0, {})

    def read_parts(self, version: dict, parts: Sequence[int]) -> DataFrame | None:
        """The rows of some parts of a table that ``replace_parts`` writes, or None."""
        paths = [version["parts"][str(p)] for p in parts if str(p) in version.get("parts", {})]
        return self.spark.read.parquet(*paths) if paths else None

    def replace_parts(self, name: str, path: str, part: str, state: dict, base: tuple[int, dict]) -> None:
        """Switch to the parts written to ``path`` (by column ``part``); other parts stay as they are.

        ``state`` is kept in the same commit, so it always tells what the table holds.  Raises when
        the table changed since ``base``.
        """
        number, before = base
        new = {n.split("=", 1)[1]: f"{path}/{n}" for n in self.fs.list_names(path) if n.startswith(f"{part}=")}
        parts = {**before.get("parts", {}), **new}
        body = json.dumps({"path": path, "paths": list(parts.values()), "parts": parts, "state": state,
                           "committed_at": now_ntz().isoformat()})
        if not self.fs.create_text(f"{self._table(name)}/_commits/{number + 1:010d}.json", body):
            raise RuntimeError(f"table {name} changed while a batch was merged; run the merge again")

    def ensure_empty(self, name: str, schema, recreate: bool = False) -> None:
        """Create ``name`` as an empty table of ``schema`` when absent (or always, to recreate)."""
        if recreate or not self.exists(name):
            self.replace(name, self.spark.createDataFrame([], schema))

    def marker(self, name: str) -> str:
        return f"{self.root}/_markers/{name}"


_TS_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


class LoadLog:
    """Append-only load log: one small JSON file per event.

    ``log_id`` increases with every appended row across runs.
    """

    def __init__(self, store: Store, name: str = "load_log"):
        self.store = store
        self.folder = f"{store.root}/{name}"

    def next_id(self) -> int:
        ids = [int(n[4:-5]) for n in self.store.fs.list_names(self.folder)
               if n.startswith("log-") and n.endswith(".json") and n[4:-5].isdigit()]
        return (max(ids) + 1) if ids else 1

    def append(self, package: str, table: str, start: _dt.datetime, end: _dt.datetime | None,
               rows: int | None, status: str, error: str | None = None) -> int:
        row = {
            "package_name": package, "table_name": table,
            "run_start": start.strftime(_TS_FORMAT),
            "run_end": end.strftime(_TS_FORMAT) if end else None,
            "rows_loaded": rows, "status": status, "error_message": error,
        }
        log_id = self.next_id()
        while True:
            row["log_id"] = log_id
            if self.store.fs.create_text(f"{self.folder}/log-{log_id:012d}.json", json.dumps(row)):
                return log_id
            log_id += 1

    def read(self) -> DataFrame:
        spark = self.store.spark
        if not self.store.fs.exists(self.folder):
            return spark.createDataFrame([], schemas.LOAD_LOG)
        return (spark.read.schema(schemas.LOAD_LOG)
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
                .json(self.folder))

    def rows(self, ids: Sequence[int]) -> DataFrame:
        return self.read().filter(F.col("log_id").isin(list(ids))).orderBy("log_id")
