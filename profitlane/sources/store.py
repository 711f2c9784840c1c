"""Versioned Parquet tables with whole-table replacement.

A table lives in ``<root>/<name>/`` as numbered version directories
``v_<number>_<attempt>``, with ``_<key>`` added if the writer names one. A write goes to a new version directory and becomes visible
only once Spark's job commit has written ``_SUCCESS`` there; readers always
take the newest committed version. So a reader sees the old or the new
table, never a mix, a failed write leaves the previous version current, and
no path is ever overwritten while it is read. Old versions are kept.

Small batches can be added as changes, ``c_<number>_<attempt>_<key>``, which costs the same
however large the table is. Whoever reads the table next merges all changes since its newest
version into a new one, by the rule kept in the table's folder.

Paths go through the Hadoop file system of the session, so the same code
works on local disks, HDFS or object stores.
"""

from __future__ import annotations

import itertools
import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profitlane.operators.merge import merge_in_order

#: File in a table's folder with the rule by which changes are merged.
RULE = "merge.json"
#: Characters of a path that would stand for others.
_GLOB = re.compile(r"[\[\]{}*?]")


def _number(path: str) -> int:
    return int(path.rstrip("/").rsplit("/", 1)[-1].split("_")[1])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._rules: dict[str, dict[str, list[str]]] = {}

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folders(self, name: str, pattern: str):
        """Folders of a table whose names match, oldest first, from a single call."""
        p, fs = self._fs(f"{_GLOB.sub(r'\\\g<0>', self.table_dir(name))}/{pattern}")
        return fs.globStatus(p) or []

    def _newest_first(self, name: str, pattern: str, committed: bool = True) -> Iterator[str]:
        found = self._folders(name, pattern)
        for at in range(len(found) - 1, -1, -1):
            path = found[at].getPath().toString()
            if not committed or self._fs(path)[1].exists(self._Path(path + "/_SUCCESS")):
                yield path

    def _next_number(self, name: str) -> int:
        newest = [next(self._newest_first(name, kind, committed=False), None) for kind in ("v_*", "c_*")]
        return max((_number(path) for path in newest if path), default=0) + 1

    def _changes(self, name: str, version: str | None) -> list[str]:
        """Committed changes that ``version`` doesn't hold yet."""
        after = _number(version) if version else 0
        return list(itertools.takewhile(lambda path: _number(path) > after, self._newest_first(name, "c_*")))

    def _rule(self, name: str) -> dict[str, list[str]]:
        """The rule by which the table's changes are merged, which stays as it is once written."""
        if name not in self._rules:
            path = self._Path(f"{self.table_dir(name)}/{RULE}").toString()
            self._rules[name] = json.loads(self.spark.read.text(path, wholetext=True).first()[0])
        return self._rules[name]

    def merged(self, name: str, most: int = 0, only: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame | None:
        """The table with all changes. With more than ``most`` of them, they are first merged into a new version.

        ``only`` picks rows by the key columns of the rule, so the others needn't be merged.
        """
        version = next(self._newest_first(name, "v_*"), None)
        changes = self._changes(name, version)
        if not changes:
            return only(self.spark.read.parquet(version)) if version else None
        number = F.regexp_extract("_metadata.file_path", r"/c_(\d+)_[^/]*/[^/]*$", 1).cast("long")
        with_number = self.spark.read.parquet(*changes).withColumn("_change", number)
        stored = self.spark.read.parquet(version) if version else with_number.drop("_change").limit(0)
        if len(changes) <= most:
            return merge_in_order(only(stored), only(with_number), "_change", self._rule(name))
        path = f"{self.table_dir(name)}/v_{_number(changes[0]):012d}_{uuid.uuid4().hex[:8]}"
        merge_in_order(stored, with_number, "_change", self._rule(name)).write.mode("errorifexists").parquet(path)
        return only(self.spark.read.parquet(path))

    def add_changes(self, name: str, rows: DataFrame, key: str, rule: dict[str, list[str]]) -> None:
        """Add a batch that :func:`merge_in_order` merges by ``rule`` when the table is read; once per ``key``."""
        if self.written_for(name, key):
            return
        p, fs = self._fs(f"{self.table_dir(name)}/{RULE}")
        if not fs.exists(p):
            out = fs.create(p, True)
            out.write(bytearray(json.dumps(rule).encode()))
            out.close()
        path = f"{self.table_dir(name)}/c_{self._next_number(name):012d}_{uuid.uuid4().hex[:8]}_{key}"
        rows.write.mode("errorifexists").parquet(path)

    def current(self, name: str) -> str | None:
        """Path of the newest version, after merging the changes made since."""
        version = next(self._newest_first(name, "v_*"), None)
        if self._changes(name, version):
            self.merged(name)
            version = next(self._newest_first(name, "v_*"))
        return version

    def exists(self, name: str) -> bool:
        return any(next(self._newest_first(name, kind), None) for kind in ("v_*", "c_*"))

    def written_for(self, name: str, key: str) -> str | None:
        """The committed version or changes that an earlier write with ``key`` made, if any."""
        return next(self._newest_first(name, f"[vc]_*_{key}"), None)

    def read(self, name: str, schema: StructType | None = None, path: str | None = None) -> DataFrame | None:
        """The current version; an empty frame of ``schema`` if there is none."""
        path = path or self.current(name)
        if path is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def ensure(self, name: str, schema: StructType) -> str:
        """Create an empty committed table if the name has no version yet."""
        cur = self.current(name)
        if cur is not None:
            return cur
        return self.write(name, self.spark.createDataFrame([], schema))

    def write(self, name: str, df: DataFrame, key: str | None = None, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new version and return its path.

        A write with a ``key`` (16 hexadecimal digits that name one piece of work, such as a
        batch of one stream) happens once: a version already committed for the key is
        returned as it is. Every attempt writes to a fresh directory, so an interrupted
        attempt is never overwritten, only superseded.
        """
        done = self.written_for(name, key) if key else None
        if done is not None:
            return done
        path = f"{self.table_dir(name)}/v_{self._next_number(name):012d}_{uuid.uuid4().hex[:8]}{f'_{key}' if key else ''}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def publish(self, name: str, view: str | None = None) -> str:
        """Point a session view at the current version (replacing any earlier one)."""
        path = self.current(name)
        if path is None:
            raise ValueError(f"table {name!r} has no committed version")
        self.spark.read.parquet(path).createOrReplaceTempView(view or name)
        return path

    def publish_for_all(self, name: str) -> None:
        """Let every session that shares the catalog read the current version under ``name``.

        The name is a view in the catalog over the version's folder. Publishing a later version
        replaces it in one step; readers of the earlier one finish on its files. With a shared
        metastore the name also outlasts the application.
        """
        path = self.current(name)
        if path is None:
            raise ValueError(f"table {name!r} has no committed version")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
