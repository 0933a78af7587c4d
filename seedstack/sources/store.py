"""Versioned tables: replace one or several tables all at once, or not at all.

A Parquet overwrite deletes the old files before the new ones are complete,
so a failed job would leave readers with nothing, and a job cannot overwrite
a table it is still reading.  Instead every write goes to a new folder
``<root>/<table>/v-<id>``.  Only after all tables of one change are written and
validated is a new manifest ``<root>/_manifests/<M>.json`` created; it maps
every table name to its current folder.  The highest manifest is the current
state, so readers see either all the old tables or all the new ones, and a
run that stops half-way leaves the previous state readable and unchanged.
Nothing is rewritten or removed in place; retention of old versions is the
operator's choice.

File-system access goes through the Hadoop FileSystem of the session, so the
same code works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


class _FS:
    """The few Hadoop FileSystem calls the store needs."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._path_cls(path).getFileSystem(conf)

    def _p(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self._p(p)))

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self._p(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(str(line))
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def create_text(self, p: str, text: str) -> None:
        """Create a new file; fails if it already exists."""
        out = self.fs.create(self._p(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def publish_text(self, p: str, text: str) -> bool:
        """Make a complete new file appear at ``p``; False if ``p`` is taken.

        The text is written under another name and renamed without overwriting,
        so readers never see a part of it and one of two writers wins.
        """
        part = f"{p}.{uuid.uuid4().hex}.part"
        self.create_text(part, text)
        hadoop = self._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(self.fs.getUri(), self.fs.getConf())
        no_options = SparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            context.rename(self._p(part), self._p(p), no_options)
            return True
        except Py4JJavaError as error:
            self.fs.delete(self._p(part), False)
            if self.exists(p):
                return False
            raise error

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [str(s.getPath().getName()) for s in self.fs.listStatus(self._p(p))]


def publish_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Make one small text file appear whole at ``path``; False if it is taken."""
    return _FS(spark, path).publish_text(path, text)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create one small text file (a manifest or a report) at ``path``."""
    _FS(spark, path).create_text(path, text)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    fs = _FS(spark, path)
    return fs.read_text(path) if fs.exists(path) else None


def run_concurrently(tasks: list[Callable], max_workers: int = 8) -> list:
    """Run independent Spark actions from driver threads; results in order.

    Each action is its own job; running them together keeps the executors
    busy when each job alone has too few tasks to fill them.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


class TableStore:
    """A folder of versioned Parquet tables switched together by manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    # Reading -----------------------------------------------------------

    def _manifest_numbers(self) -> list[int]:
        names = self._fs.list_names(f"{self.root}/_manifests")
        return sorted(
            int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()
        )

    def manifest(self) -> dict[str, str | list[str]]:
        """Current table -> folder(s) mapping (empty before the first commit).

        A table is one folder, or a list of folders when rows were appended.
        """
        return self._mapping(max(self._manifest_numbers(), default=0))

    def _mapping(self, number: int) -> dict[str, str | list[str]]:
        if not number:
            return {}
        return json.loads(self._fs.read_text(f"{self.root}/_manifests/{number}.json"))["tables"]

    def exists(self, table: str) -> bool:
        return table in self.manifest()

    def paths(self, table: str) -> list[str]:
        current = self.manifest()
        if table not in current:
            raise FileNotFoundError(f"table {table!r} has no committed version in {self.root}")
        value = current[table]
        return [value] if isinstance(value, str) else list(value)

    def read(self, table: str, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*self.paths(table))

    # Writing -----------------------------------------------------------

    def stage(self, table: str, df: DataFrame) -> str:
        """Write ``df`` into a new folder that no reader sees yet."""
        path = f"{self.root}/{table}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, paths: dict[str, str | list[str]]) -> None:
        """Switch the given tables to their staged folders in one step."""
        self.publish(paths, {})

    def publish(self, replaced: dict[str, str | list[str]], added: dict[str, str]) -> None:
        """Switch some tables to staged folders and add folders to others, in one step."""

        def changed(current: dict) -> dict:
            after = {**current, **replaced}
            for name, path in added.items():
                before = current.get(name, [])
                after[name] = [*([before] if isinstance(before, str) else before), path]
            return after

        self._switch(changed)

    def _switch(self, change: Callable[[dict], dict]) -> None:
        """Publish the changed mapping; start again when another writer was first."""
        while True:
            number = max(self._manifest_numbers(), default=0)
            current = self._mapping(number)
            text = json.dumps({"tables": change(current)}, sort_keys=True)
            if self._fs.publish_text(f"{self.root}/_manifests/{number + 1}.json", text):
                return

    def change(
        self,
        replaced: dict[str, DataFrame],
        appended: dict[str, DataFrame],
        validate: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> dict[str, DataFrame]:
        """Replace some tables and add rows to others, all at once.

        New rows go to new folders, and earlier folders of a table stay as they
        are.  ``validate`` receives the written rows and raises to abort; in that
        case nothing becomes visible.  Returns the written rows.
        """
        tables = {**replaced, **appended}
        staged = dict(
            zip(tables, run_concurrently([lambda n=n, d=d: self.stage(n, d) for n, d in tables.items()]))
        )
        written = {name: self.spark.read.parquet(path) for name, path in staged.items()}
        if validate is not None:
            validate(written)

        added = {name: staged[name] for name in appended if not written[name].isEmpty() or not self.exists(name)}
        self.publish({name: staged[name] for name in replaced}, added)
        return written

    def replace_many(
        self,
        tables: dict[str, DataFrame],
        validate: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> dict[str, DataFrame]:
        """Stage several tables, validate them together, then switch them all."""
        return self.change(tables, {}, validate)

    def replace(
        self,
        table: str,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Stage, validate and switch one table."""
        check = (lambda w: validate(w[table])) if validate is not None else None
        return self.replace_many({table: df}, check)[table]

    def register(self, table: str, path: str) -> None:
        """Start ``table`` from existing files (for example a raw source), uncopied."""
        self.commit({table: [path]})

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to ``table`` as a new folder; earlier folders stay as they are.

        Returns the appended rows as written.
        """
        return self.change({}, {table: rows})[table]

    def ensure_tables(self, declared: dict) -> list[str]:
        """Create each declared table that does not exist yet, empty, in one commit.

        ``declared`` maps table names to schemas.  Existing tables are left
        alone.  Returns the names created.
        """
        current = self.manifest()
        missing = [name for name in declared if name not in current]
        staged = {
            name: self.stage(name, self.spark.createDataFrame([], declared[name]))
            for name in missing
        }
        if staged:
            self.commit(staged)
        return missing
