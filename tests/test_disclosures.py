import random
from datetime import date

from slicepost.operators import disclosures
from slicepost.sources.tables import AUDIT_LOG, PORTFOLIOS
from tests.samples import at, make_delivery, make_portfolio
from tests.support import frame


def get_disclosures_by_client(spark, facts, audit_rows):
    summary_df = disclosures.summarise_disclosures(
        frame(spark, PORTFOLIOS, facts), frame(spark, AUDIT_LOG, audit_rows)
    )
    return {
        row.client_name: (row.addresses, row.recipients) for row in summary_df.collect()
    }


def test_distinct_counts_match_brute_force(at_any_size, spark):
    rng = random.Random(2)
    facts = [
        make_portfolio(
            client_name=f"C{rng.randrange(60)}",
            region=rng.choice("AABBCDE"),
            month_date=date(2025, 3, rng.randint(1, 9)),
        )
        for _ in range(150)
    ]
    audit_rows = [
        make_delivery(
            rng.randrange(70),
            at(days=rng.randrange(5)),
            email=f"{rng.randrange(50)}@test.example",
            region_filter=rng.choice("AABBCDF"),
        )
        for _ in range(120)
    ]
    deliveries_by_client = {fact["client_name"]: [] for fact in facts}
    for fact in facts:
        region_deliveries = (
            row for row in audit_rows if row["region_filter"] == fact["region"]
        )
        deliveries_by_client[fact["client_name"]] += (
            r
            for r in region_deliveries
            if r["delivered_at"].date() >= fact["month_date"]
        )
    assert get_disclosures_by_client(spark, facts, audit_rows) == {
        client: tuple(
            len({row[column] for row in rows}) for column in ("email", "recipient_id")
        )
        for client, rows in deliveries_by_client.items()
    }


def test_large_regions_sharing_clients_and_recipients_avoid_join_explosion(
    spark, monkeypatch
):
    def spy_fan_out(*args):
        joined_df = original_fan_out(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    original_fan_out = disclosures.fan_out
    join_row_counts = []
    monkeypatch.setattr(disclosures, "fan_out", spy_fan_out)
    facts = [
        make_portfolio(client_name=f"C{n}", region=region)
        for n in range(1000)
        for region in "AB"
    ]
    recipients_by_region = {"A": range(1000), "B": range(500, 1500)}
    audit_rows = [
        make_delivery(n, at(days=n % 3), region_filter=r)
        for r, ids in recipients_by_region.items()
        for n in ids
    ]
    assert set(get_disclosures_by_client(spark, facts, audit_rows).values()) == {
        (1500, 1500)
    }
    assert join_row_counts == [6]
