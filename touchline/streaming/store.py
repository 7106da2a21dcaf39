"""Per-batch Parquet snapshots: the state of the streaming jobs.

Each micro-batch writes every table it maintains to ``<root>/<table>/batch=<id>``
and finishes with a ``_SUCCESS`` marker (written by Spark on commit). A
replayed batch id overwrites its own folder, so re-running a batch after a
failure is harmless; the next batch reads the newest committed folder below
its own id. Folders are listed through the Hadoop file system of the session,
so the root can be any shared store the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


#: Player ids are random text, of which this leaves about half and the usual codec nearly all.
COMPRESSION = "zstd"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, batch_id: int) -> str:
        """The folder of ``table``'s snapshot for ``batch_id``."""
        return f"{self.root}/{table}/batch={batch_id:012d}"

    def committed(self, table: str) -> list[int]:
        """Batch ids with a complete snapshot of ``table``, ascending."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        base = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        fs = base.getFileSystem(conf)
        if not fs.exists(base):
            return []
        ids = []
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def write(self, table: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the snapshot of ``table`` for ``batch_id`` and return it read back."""
        path = self.path(table, batch_id)
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def latest(self, table: str, schema: StructType, before: int | None = None) -> DataFrame | None:
        """The newest committed snapshot of ``table`` (below ``before`` when given)."""
        ids = [i for i in self.committed(table) if before is None or i < before]
        if not ids:
            return None
        return self.spark.read.schema(schema).parquet(self.path(table, ids[-1]))

    def history(self, table: str, schema: StructType, upto: int) -> DataFrame:
        """The union of every committed batch of an append-only ``table`` up to ``upto``."""
        ids = [i for i in self.committed(table) if i <= upto]
        if not ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path(table, i) for i in ids])


class PartitionedTable:
    """A table of which each batch rewrites only the partitions that it touches.

    A batch adds new versions of its partitions; readers take the newest version
    of each. Nothing is overwritten in place, so a lost or repeated batch leaves
    the versions before it intact. Partition values are few, such as the fixtures
    of a season.
    """

    def __init__(self, store: SnapshotStore, name: str, key: str, schema: StructType):
        self.store = store
        self.name = name
        self.key = key
        self.schema = schema

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Add the whole new content of every partition that occurs in ``rows``; large ones are written by many tasks."""
        path = self.store.path(self.name, batch_id)
        rows.hint("rebalance", self.key).write.mode("overwrite").partitionBy(self.key).parquet(path, compression=COMPRESSION)
        written = self.store.spark.read.schema(self.schema).parquet(path).select(self.key).distinct()
        self.store.write(f"{self.name}_keys", batch_id, written.withColumn("batch", F.lit(batch_id).cast("long")))

    def read(self, before: int, keys: list | None = None) -> DataFrame:
        """The newest version below batch ``before`` of all partitions, or of those in ``keys``."""
        known = self.store.history(f"{self.name}_keys", StructType([self.schema[self.key], StructField("batch", LongType())]), before - 1)
        if keys is not None:
            known = known.filter(F.col(self.key).isin(keys))
        newest = known.groupBy(self.key).agg(F.max("batch").alias("batch")).collect()
        spark = self.store.spark
        if not newest:
            return spark.createDataFrame([], self.schema)
        paths = [f"{self.store.path(self.name, r['batch'])}/{self.key}={r[self.key]}" for r in newest]
        rows = spark.read.schema(self.schema).option("basePath", f"{self.store.root}/{self.name}").parquet(*paths)
        return rows.select(*self.schema.fieldNames())
