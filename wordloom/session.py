"""Session settings and shared storage locations.

Jobs that persist intermediate tables or streaming progress write them below the folder the cluster
names in ``spark.checkpoint.dir``; that folder must be on shared storage visible to every executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins at runtime: it turns a shuffle
# join into a broadcast join only when the measured side is small, coalesces small shuffle
# partitions and splits skewed ones, so hot terms and labels do not pile up in one task.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Broadcast joins only from sizes measured at runtime, never from static estimates, which
    # undercount exploded rows.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "64MB",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings of ``RECOMMENDED_CONF`` on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the session setting first and the SparkContext's checkpoint folder second. Raises when
    neither is set, because a machine-local fallback would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/wordloom/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever file system the path names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of what is written inside, as soon as it is written.

    Otherwise they stay on the executors' disks until the driver happens to collect garbage, so a job of
    many steps holds the shuffles of all of them at once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it as a Parquet table below the checkpoint root and read it back.

    Used where one intermediate table feeds several later steps (tokenized documents read by both
    training and scoring, a model read by every scoring step, the input of a sorted write, whose
    range boundaries come from a sampling pass): the later steps read the stored copy, which cuts
    the lineage, so a lost executor does not force recomputation from the raw input. Writing the
    table is one pass over the data, where an RDD checkpoint would compute it twice. What was shuffled
    to compute it is deleted once it is stored.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'tables')}"
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
