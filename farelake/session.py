"""Session settings and the shared folder jobs write their tables into."""

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution (coalesces small shuffle
# partitions to about 256 MB, splits skewed ones, re-plans joins from runtime
# sizes), 256 MB scan splits (jobs read few columns, so a split's decoded size
# stays well below executor memory), ANSI arithmetic, zone-less timestamps
# read as TIMESTAMP_NTZ.  Set spark.sql.shuffle.partitions to about the
# largest shuffle's bytes / 256 MB (for example 4000 for a 1 TB shuffle);
# adaptive execution merges what turns out smaller.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str = None, app_name: str = "farelake", conf: dict = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  It must be on storage every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path


def read_parquet_if_exists(spark: SparkSession, path: str, schema=None):
    """``spark.read.parquet(path)`` (with ``schema`` if given), or None when the path does not exist."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system (lists, reads no data)."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), f"farelake-{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint (a lost executor never
    forces recomputing the inputs) but computes ``df`` only once; an eager
    ``checkpoint()`` computes it twice, once to count and once to write.
    Meant for small intermediate tables (decisions, ranks, offsets).
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Files that one task may keep open while it writes a partitioned table.
OPEN_FILES = 16


def write_partitioned(df: DataFrame, column: str, path: str, mode: str, overwrite: str = "static", **options) -> None:
    """Write ``df`` to ``path`` as Parquet, partitioned by ``column``.

    Each task keeps a file open for every value of ``column`` it meets, so it
    writes rows as they come.  Otherwise it would first sort its rows by
    ``column``, which takes memory for all of them.  Only the rows of a task that
    meets more than :data:`OPEN_FILES` values are sorted, from there on.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(max(int(before), OPEN_FILES)))
    try:
        df.write.mode(mode).options(partitionOverwriteMode=overwrite, **options).partitionBy(column).parquet(path)
    finally:
        conf.set(setting, before)
