import json
import random

import pytest

from slicepost.operators import recipient_edits as edits
from slicepost.plans import recipients
from slicepost.sources.namespaces import OverlayNamespace, FolderNamespace
from slicepost.sources.tables import RECIPIENTS, REQUESTS, STRING
from slicepost.sources.versions import VersionStore
from tests.samples import create, make_random_requests, recipient, make_request
from tests.support import (
    LARGE_SCALE_CONF,
    get_all_jobs,
    assert_matches_sql,
    configured,
    frame,
    get_executed_plan,
    collect_rows,
)


def set_aside(folder):
    rejected_df = VersionStore(folder).appended(
        recipients.SET_ASIDE, REQUESTS.schema.add("reason", STRING)
    )
    return sorted((row.request_id, row.reason) for row in rejected_df.collect())


@pytest.mark.parametrize("name", ["apply_recipient_requests", "recipient_versions"])
@pytest.mark.parametrize("seed", [1, 2])
def test_random_requests_match_sequential_replay(spark, tables, name, seed):
    config = [
        recipient(recipient_id, is_active=recipient_id % 2 == 0)
        for recipient_id in range(1, 31)
    ]
    requests = make_random_requests(
        random.Random(seed), 400, targets=[None, *range(1, 60)]
    )
    source = tables(
        recipient_config=config + config[:3],
        recipient_requests=requests + requests[:40],
    )
    job = get_all_jobs()[name]
    assert_matches_sql(job.run(spark, source).toArrow(), source, job)


def test_new_recipients_get_sequential_ids_and_defaults(spark, tables, folder):
    requests = [
        create(3, filter_value='Q"é'),
        create(1, filter_column="", filter_value="North", is_active=True),
        create(2, email=None, format=None),
    ]
    source = tables(recipient_config=[recipient(11)], recipient_requests=requests)
    _, first, second = sorted(
        recipients.add_recipients(spark, source, folder.path).collect()
    )
    assert (first.recipient_id, first.filter_column, first.filters) == (
        12,
        "region",
        "[]",
    )
    assert (second.recipient_id, first.is_active, second.is_active) == (13, True, False)
    assert json.loads(second.filters) == [
        {"column": "region", "operator": "=", "value": 'Q"é'}
    ]
    assert set_aside(folder) == [(2, "missing email, format")]


def test_toggle_requests_for_unknown_ids_are_rejected(spark, tables, folder):
    requests = [
        make_request(1, "toggle", 1),
        make_request(2, "toggle", 9),
        make_request(3, "toggle"),
    ] * 2
    source = tables(recipient_config=[recipient(1)], recipient_requests=requests)
    toggled_df = recipients.toggle_recipients(spark, source, folder.path).drop(
        "toggles"
    )
    published_df = VersionStore(folder).latest(RECIPIENTS.name, toggled_df)
    assert collect_rows(published_df) == [recipient(1, is_active=False)]
    assert set_aside(folder) == [(2, edits.NOT_FOUND), (3, edits.NOT_FOUND)]


def test_toggling_twice_restores_the_config(spark):
    config_df = frame(spark, RECIPIENTS, [recipient(1), recipient(1, is_active=False)])
    requests_df = frame(spark, REQUESTS, [make_request(1, "toggle", 1)])
    toggled_df = edits.toggle(config_df, requests_df).drop("toggles")
    assert sorted(
        edits.toggle(toggled_df, requests_df).drop("toggles").collect()
    ) == sorted(config_df.collect())


def test_all_recipients_can_be_deactivated_without_a_request(spark, tables):
    source = tables(recipient_config=[recipient(1), recipient(2, is_active=False)])
    rows = sorted(recipients.set_all_active(spark, source, active=False).collect())
    assert [(row.is_active, row.changed) for row in rows] == [
        (False, True),
        (False, False),
    ]


def test_edits_accumulate_in_overlay_namespace(spark, tables, folder):
    requests = [
        make_request(1, "toggle", 1),
        make_request(2, "delete", 2),
        make_request(3, "update", 1, region="X"),
    ]
    source = tables(
        recipient_config=[recipient(1), recipient(2)], recipient_requests=requests
    )
    overlay = OverlayNamespace(
        FolderNamespace(spark, source), {RECIPIENTS: folder.path}
    )
    recipients.toggle_recipients(spark, overlay, folder.path)
    recipients.delete_recipients(spark, overlay, folder.path)
    recipients.patch_recipients(spark, overlay, folder.path)
    assert collect_rows(overlay.read(RECIPIENTS)) == [
        recipient(1, is_active=False, region="X")
    ]
    recipients.apply_recipient_requests(spark, overlay)
    overlay.append(RECIPIENTS, overlay.read(RECIPIENTS))
    assert (
        collect_rows(overlay.read(RECIPIENTS))
        == [recipient(1, is_active=False, region="X")] * 2
    )
    assert (
        FolderNamespace(spark, source).read(RECIPIENTS).filter("is_active").count() == 2
    )
    with pytest.raises(ValueError, match="versions"):
        overlay.stream(RECIPIENTS)


def test_apply_requests_shuffles_config_once(spark, odd_tables):
    namespace = FolderNamespace(spark, odd_tables)
    with configured(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(
            edits.apply_requests(namespace.read(RECIPIENTS), namespace.read(REQUESTS))
        )
    assert (
        plan.partition(f"{RECIPIENTS.name}.parquet")[0].count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_rerun_applies_only_new_requests_and_does_not_reuse_ids(spark, tables, folder):
    def run_merge(request_rows):
        source = tables(
            recipient_config=[recipient(1), recipient(2)],
            recipient_requests=request_rows,
        )
        merged_df = recipients.apply_recipient_requests(spark, source, folder.path)
        return sorted((row.recipient_id, row.is_active) for row in merged_df.collect())

    requests = [
        make_request(1, "toggle", 3),
        create(2),
        make_request(3, "toggle", 1),
        make_request(4, "delete", 3),
        make_request(5, "delete", 2),
        make_request(6, "update", 2, company="Too late"),
        make_request(7, "archive", 1),
        make_request(8, "bulk_toggle"),
    ]
    assert run_merge(requests) == [(1, False)]
    assert run_merge([*requests, create(9, is_active=True)]) == [(1, False), (4, True)]
    assert set_aside(folder) == [
        (1, edits.NOT_FOUND),
        (6, edits.NOT_FOUND),
        (7, "unknown action"),
        (8, "missing is_active"),
    ]
