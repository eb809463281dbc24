"""Writers for derived tables.

Tables are replaced copy-on-write: a job writes a new location and never
overwrites the path it is reading from.  Locations live under the cluster's
shared work folder (``spark.checkpoint.dir``) unless the caller names one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bizlens.session import work_root


def new_location(spark: SparkSession, table: str) -> str:
    """A fresh, unused location for a new version of ``table``."""
    return f"{work_root(spark)}/bizlens/tables/{table}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a location that must not exist yet; return the path."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, table: str,
                path: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new location and return the written table, read back.

    Reading the written files back cuts the lineage: later stages start from
    the stored table instead of recomputing the whole plan, and a lost executor
    only costs the re-read of its files.
    """
    location = path or new_location(spark, table)
    write_table(df, location, partition_by)
    return spark.read.schema(df.schema).parquet(location)


def pin(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` once as a new table and return the stored rows.

    For a result that several later steps read: its plan runs once, in one
    job, and the steps read the stored files instead of recomputing it.
    """
    return materialize(df.sparkSession, df, f"pinned/{name}")
