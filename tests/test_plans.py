"""Tests for the query plan properties needed to scale to large inputs."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skyarc.plans import limits
from skyarc.plans.staging import lookup, scratch_folder, stage
from skyarc.search import jobs as search
from tests.support.data import LOW_LIMITS_CONF, settings


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_broadcasts_only_below_size_threshold(spark, capsys):
    keys_df = spark.range(100)
    small_df, large_df = (
        keys_df.withColumn("texts", F.array(F.repeat(F.lit("x"), size)))
        for size in (1, 1000)
    )
    with settings(spark, {**LOW_LIMITS_CONF, limits.BROADCAST_BYTES: "50000"}):
        assert "BroadcastHashJoin" in get_query_plan(
            keys_df.join(lookup(small_df), "id"), capsys
        )
        assert "Broadcast" not in get_query_plan(
            keys_df.join(lookup(large_df), "id"), capsys
        )


def test_stage_collects_metrics_for_empty_dataframe(spark):
    staged = stage(spark.range(5).filter("false"), highest="max(id)")
    assert (staged.rows, staged.bytes, staged.observed) == (0, 0, {"highest": None})


def test_stage_supports_special_column_names(spark):
    df = spark.range(1).select(
        *(F.lit("text").alias(name) for name in ("a.b", "a b", "a`b", "_rows"))
    )
    assert stage(df, as_table=True).frame.collect() == df.collect()


def test_scratch_folder_is_under_checkpoint_dir(spark):
    scratch_dir = scratch_folder(spark, "example")
    assert scratch_dir.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in scratch_dir


def test_single_row_group_is_repartitioned_even_with_a_split_per_core(spark, tmp_path):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    path = tmp_path / "log.parquet"
    pq.write_table(pa.table({"seq": range(10_000)}), path)
    with settings(
        session,
        {"spark.sql.files.maxPartitionBytes": str(path.stat().st_size // num_cores)},
    ):
        df = session.read.parquet(str(path))
        assert df.rdd.getNumPartitions() >= num_cores
        assert (
            limits.repartition_narrow_scan(df, "seq")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            == num_cores
        )
