"""Session helpers: building a session for the command line, and the shared work folder.

Jobs that must materialise data (lineage cuts, streaming sinks and their
checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor's work can be recomputed or re-read by any other.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and turns joins whose side
# proves small at run time into broadcast joins.
#
# For inputs of many terabytes, give the shuffle many partitions and let
# adaptive execution merge them to the advisory size; running counts keep
# their state in RocksDB so that state larger than memory spills to disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "clickscope", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them.

    When a session is already active (inside ``spark-submit`` or a notebook),
    that session is returned as it is.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Read from the session: ``SparkContext.getCheckpointDir()`` when one was
    set, else the ``spark.checkpoint.dir`` setting. When neither is set, a local
    session gets a temporary folder; on a cluster that is an error, because the
    driver and the executors share no local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="clickscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    The folder is deleted when the application ends.
    """
    folder = f"{checkpoint_root(spark)}/clickscope/{job}/{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


def materialize(df, job: str):
    """Write ``df`` to a work folder as Parquet and return the written table.

    For intermediate results that several later steps read: they are computed
    once, keep column pruning, and survive the loss of any executor.
    """
    folder = f"{work_folder(df.sparkSession, job)}/table"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Intermediate tables of ``job``, deleted at the end of the block.

    Yields a function that writes a table under a name and returns the written one. Whatever
    is made from these tables must be stored elsewhere before the block ends.
    """
    folder = work_folder(spark, job)

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    try:
        yield store
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan.

    Used by iterative jobs so that each round's plan does not grow with the
    number of rounds, and so that a lost executor re-reads the last round
    instead of recomputing all of them. The rows are held in executor memory
    (spilling to disk) while they are written, because writing a checkpoint
    otherwise computes them a second time; the hold is released once the
    checkpoint exists.
    """
    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
