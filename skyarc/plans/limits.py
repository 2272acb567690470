"""Size thresholds for choosing between equivalent plans. They never affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES = "spark.skyarc.broadcastBytes"
TASK_ROWS = "spark.skyarc.taskRows"
BATCH_BYTES = "spark.skyarc.batchBytes"
ROW_GROUP_ROWS = "spark.skyarc.rowGroupRows"
PUSHED_KEYS = "spark.skyarc.pushedKeys"
LISTED_CODES = "spark.skyarc.listedCodes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SPLITS_PER_CORE = 4


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a join side is broadcast rather than shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum group size that one task may sort; larger groups are range-partitioned."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch; remaining input is deferred to the next batch."""
    return int(spark.conf.get(BATCH_BYTES, str(parallelism(spark) * (128 << 20))))


def row_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per row group, the unit of data skipping in a clustered table."""
    return int(spark.conf.get(ROW_GROUP_ROWS, "500000"))


def pushed_keys(spark: SparkSession) -> int:
    """Return the maximum number of join keys to push down to the scan of the other side."""
    return int(spark.conf.get(PUSHED_KEYS, "256"))


def listed_codes(spark: SparkSession) -> int:
    """Return the maximum number of airport codes to inline in a plan instead of using a join."""
    return int(spark.conf.get(LISTED_CODES, "20000"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with every task running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to fully utilise the cluster."""
    cores = spark.sparkContext.defaultParallelism
    # A cluster with dynamic allocation reports only its currently allocated cores.
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores, ahead of a compute-intensive step on a small input."""
    return df.repartition(parallelism(df.sparkSession), *keys)


def repartition_narrow_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`repartition_across_cores`, but skip scans that already have several splits per core.

    One split per core is not enough: Spark creates that many even for a few files, and splits without a row group
    are empty.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= _SPLITS_PER_CORE * cores
        else repartition_across_cores(df, *keys)
    )
