from pyspark.sql.functions import spark_partition_id

from slicepost.operators.sizing import repartition_expensive_rows


def partitions(df):
    return df.select(spark_partition_id()).distinct().count()


def test_partition_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert partitions(repartition_expensive_rows(spark.range(1_000))) == cores
    assert (
        partitions(repartition_expensive_rows(spark.range(500_000 * cores), "id"))
        == 2 * cores
    )
