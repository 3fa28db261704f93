import re
import uuid

import pytest

from slicepost.cli import main
from slicepost.plans.index import JOBS
from tests.samples import (
    at,
    create,
    make_delivery,
    make_feed_line,
    make_portfolio,
    recipient,
    make_request,
)


def test_setup_run_and_read_audit_log_in_namespace(spark, tables, tmp_path, capsys):
    config = [recipient(1), recipient(2, report_type="unregistered"), recipient(3)]
    folder = tables(recipient_config=config, portfolio_data=[make_portfolio()])
    namespace_args = ["--namespace", f"n{uuid.uuid4().hex}"]
    main(["setup", "--folder", folder, *namespace_args])
    main(["run", *namespace_args, "--run-time", "2025-05-02T07:00+02:00"])
    assert re.search(r"\| +2\| +1\| +3\|", capsys.readouterr().out)

    main(["job", "last_delivery", *namespace_args, "--save", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [
        ("2025-05-02T05:00:00",)
    ]


def test_run_picks_up_feed_loads_and_recipient_changes_in_namespace(spark, tables):
    inbox = tables(
        recipient_config=[recipient(1), recipient(2)],
        portfolio_data=[make_portfolio()],
        recipient_requests=[make_request(1, "delete", 2), create(2, is_active=True)],
        portfolio_feed=[make_feed_line(1), make_feed_line(2, total_cases="many")],
    )
    namespace_args = ["--namespace", f"n{uuid.uuid4().hex}"]
    main(["setup", "--folder", inbox, *namespace_args])
    for job in ["portfolio_feed_load", "apply_recipient_requests"] * 2:
        main(["job", job, *namespace_args, "--inbox", inbox])
    main(["run", *namespace_args])
    audit_df = spark.table(f"{namespace_args[1]}.delivery_audit_log").select(
        "recipient_id", "row_count"
    )
    assert sorted(audit_df.collect()) == [(1, 2), (3, 0)]


def test_job_accepts_job_specific_arguments(spark, tables, tmp_path):
    audit_rows = [
        make_delivery(n, at(minutes=n), "FAILED" if n % 2 else "SUCCESS")
        for n in range(10)
    ]
    source_args = [
        "--folder",
        tables(delivery_audit_log=audit_rows, recipient_config=[recipient(1)]),
    ]
    page_args = ["--status", "FAILED", "--limit", "2", "--offset", "1"]
    main(
        [
            "job",
            "audit_page",
            *source_args,
            *page_args,
            "--save",
            str(tmp_path / "page"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "page")).select(
        "position", "email", "total"
    )
    assert sorted(saved_df.collect()) == [
        (2, "r7@test.example", 5),
        (3, "r5@test.example", 5),
    ]

    main(["job", "set_all_active", *source_args, "--active", "false"])
    assert JOBS["active_recipients"](spark, source_args[1]).count() == 0


def test_run_reads_recipient_changes_from_separate_config_dir(spark, tables, tmp_path):
    requests = [
        make_request(1, "toggle", 1),
        make_request(2, "delete", 2),
        create(3, is_active=True),
    ]
    folder = tables(
        recipient_config=[recipient(1), recipient(2)], recipient_requests=requests
    )
    config_dir = str(tmp_path / "config")
    namespace_args = ["--namespace", f"n{uuid.uuid4().hex}"]
    main(["setup", "--folder", folder, *namespace_args])
    main(
        [
            "job",
            "apply_recipient_requests",
            "--folder",
            folder,
            "--output-dir",
            config_dir,
        ]
    )
    main(["run", *namespace_args, "--config-dir", config_dir])
    audit_rows = spark.table(f"{namespace_args[1]}.delivery_audit_log").collect()
    assert [row.recipient_id for row in audit_rows] == [3]


def test_live_run_requires_run_time_for_retries():
    with pytest.raises(SystemExit, match="--run-time"):
        main(["run", "--folder", "tables", "--live", "builtins:print"])


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()
    assert all(description.endswith(".") for description in descriptions.values())
