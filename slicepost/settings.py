"""Tuning settings, read from the Spark conf so that they can be set once per cluster."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration property with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups or join keys with at most this many rows are never worth splitting across tasks.
MIN_SPLIT_ROWS = Setting("spark.slicepost.minSplitRows", 50_000)

# Broadcast join threshold, in measured uncompressed bytes.
MAX_BROADCAST_BYTES = Setting("spark.slicepost.maxBroadcastBytes", 64 << 20)

# Number of rows in each separately rendered part of an attachment.
PART_ROWS = Setting("spark.slicepost.partRows", 5_000)

# Approximate limit on the bytes of new files that a streaming job reads per micro-batch.
MAX_BATCH_BYTES = Setting("spark.slicepost.maxBatchBytes", 256 << 30)

# Number of buckets in a streaming job's table. It is fixed when the job first starts.
STREAM_BUCKETS = Setting("spark.slicepost.streamBuckets", 32)
