"""Streaming jobs that consume fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from slicepost.operators.joins import fan_out
from slicepost.reports.definition import Report
from slicepost.reports.subscriptions import has_known_report_type
from slicepost.sources.storage import Folder, create_empty_df
from slicepost.streaming.job import AggregateJob, StreamJob


class RunningKpis(AggregateJob):
    """Maintains a report's running KPIs, grouped by its burst column.

    The report must not aggregate its source rows, and must have a ``month_date`` column.
    """

    def __init__(self, folder: Folder, report: Report):
        super().__init__(folder)
        self.report = report
        self.source = report.source
        self.key = (report.burst_column,)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        kpi_aggs = (expr(kpi.value()) for kpi in self.report.kpis)
        latest_month = F.max("month_date").alias("latest_month")
        return (
            self.report.rows(stream_df).groupBy(*self.key).agg(*kpi_aggs, latest_month)
        )


class LiveBurst(StreamJob):
    """Writes each incoming source row to the outbox once per matching active subscriber."""

    def __init__(self, folder: Folder, report: Report, config_df: DataFrame):
        super().__init__(folder)
        self.source = report.source
        self._value = col(report.burst_column).cast("string")
        self._subscribers = config_df.filter(
            col("is_active") & has_known_report_type([report])
        ).select("recipient_id", "email", "filter_value")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("filter_value", self._value)

    def write(self, batch_df: DataFrame, version: Folder) -> None:
        (version / "outbox").write(
            self._shown(fan_out(batch_df, self._subscribers, ["filter_value"]))
        )

    def table(self) -> DataFrame:
        empty_df = self.transform(create_empty_df(self.spark, self.source.schema))
        schema = self._shown(empty_df.join(self._subscribers, "filter_value")).schema
        return self.versions.appended("outbox", schema)

    def _shown(self, routed_df: DataFrame) -> DataFrame:
        return routed_df.select("recipient_id", "email", *self.source.columns)
