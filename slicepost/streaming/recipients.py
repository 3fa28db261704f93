"""Streaming job that merges change requests into the recipient config."""

from pyspark.sql import DataFrame

from slicepost.operators import recipient_edits as edits
from slicepost.sources.storage import Folder, materialize
from slicepost.sources.tables import RECIPIENTS, REQUESTS
from slicepost.sources.versions import VersionStore
from slicepost.streaming.job import BUCKET_COLUMN, KeyedJob

_BULK_TOGGLES = "bulk_toggles"


class RequestMerge(KeyedJob):
    """Applies updates, toggles and deletes to a snapshot of ``config_df`` in event-time order.

    A late-arriving request may predate others that were already applied, so the full request
    history is stored and each affected bucket is recomputed from the initial snapshot.
    """

    source = REQUESTS
    key = ("recipient_id",)
    tables = (RECIPIENTS.name, REQUESTS.name, _BULK_TOGGLES)

    def __init__(self, folder: Folder, config_df: DataFrame):
        super().__init__(folder)
        snapshot_store = VersionStore(folder / "original")
        bucketed_df = config_df.select("*", self.bucket())
        if not snapshot_store.committed():
            with snapshot_store.commit() as version:
                self.replace(version / RECIPIENTS.name, config_df, ())
        self._original = snapshot_store.latest(RECIPIENTS.name, bucketed_df)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_targeted = edits.has_action(edits.UPDATE, edits.TOGGLE, edits.DELETE)
        return stream_df.filter(is_targeted | edits.is_valid_bulk_toggle())

    def write(self, batch_df: DataFrame, version: Folder) -> None:
        schema = REQUESTS.schema
        is_bulk = edits.is_valid_bulk_toggle()
        existing_toggles_df = self.stored(_BULK_TOGGLES, schema)
        if batch_df.filter(is_bulk).isEmpty():
            buckets = self.touched_by(batch_df)
            bulk_toggles_df = existing_toggles_df
        else:
            buckets = list(range(self.bucket_count))
            merged_toggles_df = edits.deduplicate_requests(
                existing_toggles_df.union(batch_df.filter(is_bulk))
            )
            bulk_toggles_df = (version / _BULK_TOGGLES / f"{BUCKET_COLUMN}=0").write(
                merged_toggles_df
            )
        existing_requests_df = self.stored(REQUESTS.name, schema, buckets)
        targeted_df = materialize(
            edits.deduplicate_requests(
                existing_requests_df.union(batch_df.filter(~is_bulk))
            )
        )
        original_df = self._original.filter(
            self._original[BUCKET_COLUMN].isin(buckets)
        ).drop(BUCKET_COLUMN)
        self.replace(version / REQUESTS.name, targeted_df, buckets)
        self.replace(
            version / RECIPIENTS.name,
            edits.apply_requests(original_df, targeted_df.union(bulk_toggles_df)),
            buckets,
        )

    def table(self) -> DataFrame:
        rewritten_buckets = list(
            map(int, self.versions.newest(RECIPIENTS.name, BUCKET_COLUMN))
        )
        unchanged_df = self._original.filter(
            ~self._original[BUCKET_COLUMN].isin(rewritten_buckets)
        ).drop(BUCKET_COLUMN)
        return unchanged_df.union(self.stored(RECIPIENTS.name, unchanged_df.schema))
