import re
import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from slicepost.concurrency import map_concurrently
from slicepost.plans import loading
from slicepost.sources.archive import AuditArchive
from slicepost.sources.namespaces import (
    CatalogNamespace,
    OverlayNamespace,
    FolderNamespace,
    NullConstraintError,
)
from slicepost.sources.storage import materialize, scratch_scope, get_shared_root
from slicepost.sources.tables import (
    AUDIT_LOG,
    PORTFOLIO_FEED,
    PORTFOLIOS,
    RECIPIENTS,
    STRING,
)
from slicepost.sources.task_files import write_files
from slicepost.sources.versions import VersionStore
from tests.samples import at, make_delivery, make_feed_line, make_portfolio, recipient
from tests.support import assert_same_rows, frame, get_executed_plan, collect_rows


@pytest.fixture(params=["catalog", "folder"])
def namespace(request, spark, tmp_path):
    if request.param == "folder":
        return FolderNamespace(spark, str(tmp_path))
    return CatalogNamespace(
        spark, f"spark_catalog.n{uuid.uuid4().hex}", str(tmp_path / "it's")
    )


def test_load_appends_by_position_and_preserves_nulls(spark, namespace):
    df = frame(spark, RECIPIENTS, [recipient(1)])
    for _ in range(2):
        namespace.create(RECIPIENTS, AUDIT_LOG)
        namespace.load(RECIPIENTS, df.toDF(*reversed(df.columns)))
    assert collect_rows(namespace.read(RECIPIENTS)) == [recipient(1)] * 2
    assert namespace.read(AUDIT_LOG).count() == 0


def test_omitted_columns_use_default_values(spark, namespace):
    provided_columns = [
        name for name in RECIPIENTS.required_columns if name != "is_active"
    ]
    namespace.create(RECIPIENTS)
    namespace.load(
        RECIPIENTS,
        frame(spark, RECIPIENTS, [recipient(1)]).select(provided_columns),
        provided_columns,
    )
    (row,) = namespace.read(RECIPIENTS).collect()
    assert row.is_active is True and row.updated_at is not None and row.filters is None


def test_load_with_null_in_required_column_writes_nothing(spark, namespace):
    namespace.create(RECIPIENTS)
    df = frame(
        spark, RECIPIENTS, [recipient(1), recipient(2, email=None, is_active=None)]
    )
    with pytest.raises(NullConstraintError, match=r"email \(1\), is_active \(1\)"):
        namespace.load(RECIPIENTS, df)
    assert namespace.read(RECIPIENTS).count() == 0


def test_bootstrap_creates_typed_tables_and_reports_null_violations(spark, tables):
    namespace_name = f"n{uuid.uuid4().hex}"
    source = tables(recipient_config=[recipient(1, company=None)])
    columns = loading.table_bootstrap(spark, source, namespace_name).collect()
    assert [
        (row.column_name, row.null_rows) for row in columns if not row.loadable
    ] == [("company", 1)]
    for table in loading.REPORT_TABLES:
        reported_dtypes = [
            (c.column_name, c.data_type) for c in columns if c.table_name == table.name
        ]
        assert spark.table(f"{namespace_name}.{table.name}").dtypes == reported_dtypes


def test_failed_write_leaves_previous_version_intact(spark, folder):
    store = VersionStore(folder)
    initial_df = spark.range(1)
    assert store.latest("numbers", initial_df).count() == 1
    with store.commit() as version:
        (version / "numbers").write(spark.range(2))
    with pytest.raises(InterruptedError), store.commit() as version:
        (version / "numbers").write(spark.range(50))
        raise InterruptedError
    assert store.latest("numbers", initial_df).count() == 2
    with store.commit() as version:
        (version / "numbers").write(
            store.latest("numbers", initial_df).union(initial_df)
        )
    assert store.latest("numbers", initial_df).count() == 3
    assert store.appended("numbers", initial_df.schema).count() == 5


def test_scratch_tables_are_written_under_shared_root(spark):
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_its_own_tables(spark):
    def all_exist(files):
        return all(Path(file.removeprefix("file:")).exists() for file in files)

    outer_files = materialize(spark.range(3)).inputFiles()
    with scratch_scope():
        inner_files = materialize(spark.range(3)).inputFiles()
        assert all_exist(inner_files)
    assert all_exist(outer_files) and not all_exist(inner_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_root(configured_session) == "hdfs:///shared"


def test_rearchiving_a_day_overwrites_only_its_partitions(spark, tables, folder):
    monday = make_delivery(1, at())
    tuesday = make_delivery(1, at(days=1), "FAILED")
    loading.audit_archive(
        spark, tables(delivery_audit_log=[monday, monday, tuesday]), folder.path
    )
    corrected = tuesday | {"status": "SUCCESS"}
    source = tables(delivery_audit_log=[make_delivery(2, at()), corrected])
    counts_df = loading.audit_archive(
        spark, source, folder.path, days=[date(2025, 3, 4)]
    )
    assert counts_df.collect() == [(date(2025, 3, 4), "SUCCESS", 1, 1, 1, 4000)]

    archived_df = AuditArchive(folder).read()
    assert_same_rows(
        collect_rows(archived_df.select(AUDIT_LOG.columns)), [monday, corrected]
    )
    filtered_plan = get_executed_plan(archived_df.filter("status = 'FAILED'"))
    assert re.search(r"PartitionFilters: \[[^]]*status[^]]*FAILED", filtered_plan)


@pytest.mark.parametrize(
    "status", ["", "a/b=c %41", "007", "__HIVE_DEFAULT_PARTITION__"]
)
def test_archive_round_trips_edge_case_status_values(spark, folder, status):
    rows = [make_delivery(1, at(), status), make_delivery(2, at(), "")]
    archive = AuditArchive(folder)
    archive.replace_days(frame(spark, AUDIT_LOG, rows))
    assert_same_rows(collect_rows(archive.read().select(AUDIT_LOG.columns)), rows)


def test_reloading_feed_appends_only_new_lines(spark, tables, folder):
    lines = [
        make_feed_line(1),
        make_feed_line(1),
        make_feed_line(2, collection_rate="61%"),
    ]
    for feed in (lines, lines, [*lines, make_feed_line(3, client_name="Birch")]):
        source = tables(portfolio_data=[make_portfolio()], portfolio_feed=feed)
        loading.portfolio_feed_load(spark, source, folder.path)

    store = VersionStore(folder)
    loaded_rows = collect_rows(store.appended(PORTFOLIOS.name, PORTFOLIOS.schema))
    assert_same_rows(
        loaded_rows,
        [make_portfolio(), make_portfolio(), make_portfolio(client_name="Birch")],
    )
    overlay = OverlayNamespace(
        FolderNamespace(spark, source), {PORTFOLIOS: folder.path}
    )
    assert_same_rows(collect_rows(overlay.read(PORTFOLIOS)), loaded_rows)
    quarantine_df = store.appended(
        "quarantine", PORTFOLIO_FEED.schema.add("bad_column", STRING)
    )
    assert collect_rows(quarantine_df) == [lines[2] | {"bad_column": "collection_rate"}]


def test_feed_upsert_is_idempotent(spark, tables):
    feed = [
        make_feed_line(1, total_cases="5"),
        make_feed_line(2, total_cases="x"),
        make_feed_line(3, region="S"),
    ]
    facts = [make_portfolio(), make_portfolio(), make_portfolio(client_name="Birch")]
    expected = [
        make_portfolio(total_cases=5),
        make_portfolio(region="S"),
        make_portfolio(client_name="Birch"),
    ]
    for _ in range(2):
        source = tables(portfolio_data=facts, portfolio_feed=feed)
        facts = collect_rows(
            loading.portfolio_feed_upsert(spark, source).drop("change")
        )
        assert_same_rows(facts, expected)


def test_write_does_not_overwrite_existing_folder(spark, folder):
    existing_file = Path(folder.create().path) / "keepsake"
    existing_file.touch()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        folder.write(spark.range(1).select(col("id")))
    with pytest.raises(FileExistsError):
        write_files(spark.sql("SELECT 'keepsake' AS path, 'other' AS content"), folder)
    assert existing_file.read_bytes() == b""


def test_concurrent_steps_inherit_local_properties_and_scratch_scope(spark):
    def run_step(num_rows):
        return spark.sparkContext.getLocalProperty("team"), materialize(
            spark.range(num_rows)
        )

    spark.sparkContext.setLocalProperty("team", "reports")
    with scratch_scope():
        teams, dfs = zip(*map_concurrently(spark, run_step, [1, 2]), strict=True)
        assert (teams, [df.count() for df in dfs]) == (("reports", "reports"), [1, 2])
    spark.sparkContext.setLocalProperty("team", None)
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in dfs[0].inputFiles()
    )


def test_version_publish_is_atomic_across_tables(spark, folder):
    store = VersionStore(folder)
    failing_df = spark.range(1).selectExpr("1 / id AS id")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.publish({"good": spark.range(2), "bad": failing_df})
    assert store.committed() == []
