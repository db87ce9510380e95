"""A folder of Parquet tables with atomic versions and idempotent appends.

Plain Parquet cannot update rows in place, so a merged table is written as a
new version directory and readers take the newest version whose write
completed (Spark's committer leaves ``_SUCCESS`` last).  Appends are keyed by
a batch id: re-running a batch overwrites its own directory, which makes a
retried micro-batch idempotent.  Tables whose rows belong to students can be
dealt into buckets of students: a step then writes new versions of the buckets
it touches, and all others keep their files.  Paths go through Hadoop's FileSystem API so
the same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

_VERSION_RE = re.compile(r"^v=(\d+)$")
_BATCH_RE = re.compile(r"^batch=(\d+)$")
_BUCKET_RE = re.compile(r"^bucket=(\d+)$")
COMMITS = "_commits"


class TableStore:
    """Tables under ``root``.

    ``buckets`` is how many buckets of students the tables that are updated
    have: one should fit a few tasks.  It must stay the same as long as the
    tables are kept.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    @classmethod
    def fresh(cls, spark: SparkSession, parent: str, prefix: str = "run") -> "TableStore":
        """A new, empty store under ``parent`` (one per job run)."""
        return cls(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}")

    # -- file-system helpers -------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark._jsc.hadoopConfiguration()
        return jpath.getFileSystem(conf), jpath

    def exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return bool(fs.exists(jpath))

    def _children(self, path: str) -> list[str]:
        fs, jpath = self._fs(path)
        if not fs.exists(jpath):
            return []
        return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]

    def _complete(self, path: str) -> bool:
        return self.exists(f"{path}/_SUCCESS")

    # -- versioned tables ----------------------------------------------------
    def versions(self, name: str) -> list[int]:
        out = []
        for child in self._children(f"{self.root}/{name}"):
            m = _VERSION_RE.match(child)
            if m and self._complete(f"{self.root}/{name}/{child}"):
                out.append(int(m.group(1)))
        return sorted(out)

    # -- steps that write several tables -----------------------------------------
    def begin(self) -> None:
        """From now on a write counts only once its step is committed."""
        fs, jpath = self._fs(f"{self.root}/{COMMITS}")
        fs.mkdirs(jpath)

    def commit(self, version: int) -> None:
        self.write_version(COMMITS, self.spark.range(1), version)

    def _committed(self, at_most: int | None) -> set[int] | None:
        """Steps whose writes count, ``at_most`` itself included: a step reads what it has written. None: all do."""
        return {*self.versions(COMMITS), at_most} if self.exists(f"{self.root}/{COMMITS}") else None

    def _readable(self, numbers: list[int], at_most: int | None) -> list[int]:
        done = self._committed(at_most)
        return [n for n in numbers if (at_most is None or n <= at_most) and (done is None or n in done)]

    def latest_version(self, name: str, at_most: int | None = None) -> int | None:
        vs = self._readable(self.versions(name), at_most)
        return vs[-1] if vs else None

    def write_version(self, name: str, df: DataFrame, version: int) -> str:
        """Write ``df`` as version ``version`` of ``name`` (overwriting a partial try)."""
        path = f"{self.root}/{name}/v={version}"
        df.write.mode("overwrite").parquet(path)
        return path

    def read(self, name: str, schema=None, version: int | None = None,
             at_most: int | None = None) -> DataFrame | None:
        """Newest complete version of ``name`` (or the one asked for), or of each of its buckets; None if absent."""
        if version is None and (paths := self.bucket_paths(name, at_most)):
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(*paths.values())
        v = version if version is not None else self.latest_version(name, at_most)
        if v is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.root}/{name}/v={v}")

    # -- tables dealt into buckets of students -----------------------------------
    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col("student_number").cast("bigint")), F.lit(self.buckets)).cast("int")

    def _touched(self, name: str, students: DataFrame, at_most: int) -> list[str]:
        """The folders that may hold rows of ``students``."""
        paths = self.bucket_paths(name, at_most)
        return [paths[b] for b, in students.select(self._bucket()).distinct().collect() if b in paths] if paths else []

    def bucket_paths(self, name: str, at_most: int | None = None) -> dict[int, str]:
        """The folder with the newest committed rows of each bucket."""
        done = self._committed(at_most)
        paths = {}
        for child in self._children(f"{self.root}/{name}"):
            if found := _BUCKET_RE.match(child):
                versions = [int(m.group(1)) for c in self._children(f"{self.root}/{name}/{child}") if (m := _VERSION_RE.match(c))]
                versions = [v for v in versions if (at_most is None or v <= at_most) and (done is None or v in done)]
                if versions:
                    paths[int(found.group(1))] = f"{self.root}/{name}/{child}/v={max(versions)}"
        return paths

    def read_students(self, name: str, students: DataFrame, at_most: int | None) -> DataFrame | None:
        """The rows of ``students``, from the buckets that hold them; None if there are no such buckets yet."""
        own = [] if at_most is None else self._touched(name, students, at_most)
        return self.spark.read.parquet(*own).join(students, "student_number", "left_semi") if own else None

    def replace_students(self, name: str, rows: DataFrame, students: DataFrame, version: int, previous: int | None) -> None:
        """Put ``rows`` in the place of all that step ``previous`` left of ``students`` (distinct student numbers).

        Only the buckets of these students are written, each as a version of
        its own, so a step that is repeated or never committed harms nothing.
        """
        touched = [] if previous is None else self._touched(name, students, previous)
        if touched:
            others = self.spark.read.parquet(*touched).join(students, "student_number", "left_anti")
            rows = others.unionByName(rows)
        (rows.withColumn("bucket", self._bucket()).withColumn("v", F.lit(version)).hint("rebalance", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "v")
         .parquet(f"{self.root}/{name}"))

    # -- append-only logs ----------------------------------------------------
    def append(self, name: str, df: DataFrame, batch_id: int) -> str:
        """Write one batch of an append-only table; a retry replaces the same batch."""
        path = f"{self.root}/{name}/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return path

    def read_batch(self, name: str, batch_id: int, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/{name}/batch={batch_id}")

    def batches(self, name: str) -> list[int]:
        out = []
        for child in self._children(f"{self.root}/{name}"):
            m = _BATCH_RE.match(child)
            if m and self._complete(f"{self.root}/{name}/{child}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def read_log(self, name: str, schema, at_most: int | None = None) -> DataFrame:
        """All complete batches of an append-only table (up to batch ``at_most``)."""
        paths = [f"{self.root}/{name}/batch={b}" for b in self._readable(self.batches(name), at_most)]
        if not paths:
            if schema is None:
                raise ValueError(f"table {name} has no batches yet and no schema was given")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)
