from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from evenkeel.execution import session_default
from evenkeel.llm.frames import look_up, materialize


def test_skewed_join_spreads_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(30_000).withColumn(
        "k", greatest(col("id") - 20_000, lit(0))
    )
    lookup_df = spark.range(9_000).select(
        col("id").alias("k"), (col("id") + 1).alias("value")
    )
    with (
        session_default(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_default(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        joined_df = look_up(skewed_df, lookup_df, ["k"], ["id"]).withColumn(
            "task", spark_partition_id()
        )
        result_pdf = joined_df.toPandas()
    assert sorted(result_pdf.id) == list(range(30_000))
    assert (
        result_pdf.value.fillna(0) == (result_pdf.k + 1) * (result_pdf.k < 9_000)
    ).all()
    assert result_pdf.task.value_counts().max() < 6_000


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1), "copy").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file
