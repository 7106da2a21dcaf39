"""Writing snapshots: every job that changes a table writes a new directory.

Parquet has no in-place update, so a new table version is a new directory under
the session's shared work folder (``spark.checkpoint.dir``). Reading the
written snapshot back also cuts the lineage, so a lost executor recomputes from
the snapshot rather than from the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.session import new_run_dir
from touchline.sources.tables import VERSIONS
from touchline.streaming.store import COMPRESSION, SnapshotStore


def publish(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet snapshot and return the snapshot as a DataFrame."""
    spark = df.sparkSession
    target = path or new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(target, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(target)


def publish_version(df: DataFrame, table: str) -> DataFrame:
    """Write the whole new version of a stored table and return it.

    If the session names a folder of table versions (``touchline.versions``), the
    version is added there and the next job that opens the store reads it.
    Otherwise it is a snapshot of this run alone.
    """
    folder = df.sparkSession.conf.get(VERSIONS, None)
    if not folder:
        return publish(df, table)
    versions = SnapshotStore(df.sparkSession, folder)
    return versions.write(table, max(versions.committed(table), default=0) + 1, df)
