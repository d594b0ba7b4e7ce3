"""Session helpers: the shared work folder and per-run output folders."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "published long, folder string"


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors: the session's ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...).  Only a local-mode session without one gets a
    fresh folder of its own, which then also becomes its checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if path:
        return path.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="sparkminer-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/sparkminer/{job}/{uuid.uuid4().hex}"


def outputs_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where all runs of ``job`` over one tables folder keep their outputs, so that later jobs find them."""
    return f"{shared_dir(spark)}/sparkminer/{job}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def publish(spark: SparkSession, outputs: str, version: str) -> None:
    """Make a finished ``version`` folder under ``outputs`` the current one.

    Nothing is overwritten in place: readers find the former version whole until the new one is complete.
    """
    spark.createDataFrame([(time.time_ns(), version)], VERSIONS).coalesce(1).write.mode("append").json(f"{outputs}/versions")


def current_version(spark: SparkSession, outputs: str) -> str:
    """The folder that was published last under ``outputs``."""
    return spark.read.schema(VERSIONS).json(f"{outputs}/versions").orderBy(F.desc("published")).first()["folder"]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` once into a new folder that all executors share, and read it back.

    This cuts the lineage as a checkpoint does, but compressed and by column, and Spark then plans joins by the true size:
    after a checkpoint it still takes exploded rows for no larger than the rows they come from.  Parquet writes and reads
    whole row groups in memory, a hundred rows or more of them; ``large_rows`` of some megabytes get a group each.
    """
    path = run_dir(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    (writer.option("parquet.block.row.count.limit", 1) if large_rows else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder, e.g. ``<dir>/web_links.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))
