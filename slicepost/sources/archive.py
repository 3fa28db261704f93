"""Audit log archive, partitioned by delivery date and status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

from slicepost.functions.times import utc_date
from slicepost.sources.storage import Folder
from slicepost.sources.tables import AUDIT_LOG, DATE, optional
from slicepost.sources.versions import VersionStore

DAY_COLUMN = "delivery_date"
DATED_AUDIT_SCHEMA = StructType([*AUDIT_LOG.fields, optional(DAY_COLUMN, DATE)])


def with_delivery_date(audit_df: DataFrame) -> DataFrame:
    return audit_df.withColumn(DAY_COLUMN, utc_date("delivered_at"))


class AuditArchive:
    """Deduplicated audit records. Filters on date or status benefit from partition pruning."""

    def __init__(self, folder: Folder):
        self._versions = VersionStore(folder)

    def replace_days(self, audit_df: DataFrame) -> None:
        """Atomically replace the date partitions present in ``audit_df``, leaving others intact."""
        # Spark reads an empty partition value, or __HIVE_DEFAULT_PARTITION__, as null. Escape such
        # statuses with a leading dash so that they round-trip.
        escaped_status = regexp_replace("status", r"\A(?=[-_]|\z)", "-")
        df = with_delivery_date(audit_df.distinct()).withColumn(
            "status", escaped_status
        )
        df = df.hint("rebalance", DAY_COLUMN, "status")
        with self._versions.commit() as version:
            (version / AUDIT_LOG.name).append(df, partition_by=[DAY_COLUMN, "status"])

    def read(self) -> DataFrame:
        df = self._versions.latest_partitions(
            AUDIT_LOG.name, DATED_AUDIT_SCHEMA, DAY_COLUMN
        )
        return df.withColumn("status", regexp_replace("status", r"\A-", ""))
