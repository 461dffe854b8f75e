"""Tests for the closing report and the freight cost pipeline."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from tests.support import create_df, outage, values
from tidewharf.plans.chain import read_chain_log
from tidewharf.plans.reports import closing, freight, parcels
from tidewharf.sources.table import Table

HEADER = "TABLE,DATE,RECORD_COUNT,AMOUNT\n"
MAY_1 = datetime(2025, 5, 1)
MAY_2 = datetime(2025, 5, 2)


def read_report_files(report: closing.Report) -> list[str]:
    return [file.read_text() for file in Path(report.folder.path).glob("*.csv")]


def test_report_is_single_file_with_header_even_when_empty(sandbox):
    assert read_report_files(closing.publish_final_report(sandbox.run)) == [HEADER]
    mail_config = {"cc_list": "a@corp.example; REPORTS@corp.example"}
    run = sandbox.fill(
        card_activity=[
            {"received_at": MAY_1, "pymt_amt": Decimal(1200)},
            {"received_at": MAY_2},
        ],
        ref_codes=[
            {
                "code_set": "mail_group",
                "code": 1,
                "name": "final_output",
                "mail": mail_config,
            }
        ],
    )
    report = closing.publish_final_report(run)
    expected_lines = (
        "card_activity,2025-05-02,1,0.00\ncard_activity,2025-05-01,1,1200.00\n"
    )
    assert (read_report_files(report), report.summary_rows) == (
        [HEADER + expected_lines],
        2,
    )
    assert values(report.recipients, "recipient_nbr", "address", "list_kind") == [
        (1, "reports@corp.example", "to"),
        (2, "a@corp.example", "cc"),
    ]


def test_freight_pipeline_stops_on_failure_and_prices_all_parcels_on_rerun(
    spark, sandbox
):
    run = sandbox.run
    tariff = freight.Tariff(
        per_parcel=Decimal(4),
        per_unit=Decimal(1),
        express_factor=Decimal(2),
        own_fleet_from_units=20,
        own_fleet_factor=Decimal("0.5"),
        free_freight_from=Decimal(100),
        charge_per_unit=Decimal("0.25"),
    )
    orders = [(1, "5-LOW", 100.0), (2, "5-LOW", 50.0), (3, "1-URGENT", None)]
    line_items = [
        (1, 7, MAY_1, 10.0, "N"),
        (1, 7, MAY_1, 6.0, "R"),
        (2, 7, MAY_2, 4.0, "N"),
        (3, None, MAY_2, 1.0, None),
        (4, 7, None, None, None),
    ]
    order_schema = "o_orderkey bigint, o_orderpriority string, o_totalprice double"
    line_item_schema = """
        l_orderkey bigint, l_suppkey bigint, l_shipdate timestamp_ntz, l_quantity double,
        l_returnflag string"""
    create_df(spark, order_schema, orders).write.parquet(run.inputs.path("orders"))
    create_df(spark, line_item_schema, line_items).write.parquet(
        run.inputs.path("lineitem")
    )

    def get_table_versions() -> list[int]:
        return [
            run.table(f"freight_{step}").version
            for step in freight.build_freight_jobs(tariff)
        ]

    with outage(
        Table,
        "replace",
        when=lambda table, _: table.folder.path.endswith("parcel_cost"),
    ):
        freight.run_freight_costs(run, tariff)
    assert values(
        read_chain_log(run, freight.FREIGHT_CHAIN), "entry_nbr", "job", "outcome"
    ) == [
        (1, "route_matrix", "succeeded"),
        (2, "parcel_master", "succeeded"),
        (3, "own_shipper_adjustment", "succeeded"),
        (4, "customer_charge_adjustment", "succeeded"),
        (5, "parcel_cost", "failed"),
    ]
    assert get_table_versions() == [1] * 4 + [0] * 6 and not run.warehouse.holds(
        "exports"
    )

    # The high-volume route costs (20 + 8) / 2 for 20 units, or 0.70 per unit.
    # The express parcel costs 10.
    assert values(freight.run_freight_costs(run, tariff).lines()) == [
        (1, "freight_cost_audit", "2025-05-02", "2", "1.20"),
        (2, "freight_sales_audit", "2025-05-02", "2", "11.55"),
        (3, "freight_cost_audit", "2025-05-01", "1", "-1.20"),
        (4, "freight_credit_audit", "2025-05-01", "1", "4.20"),
        (5, "freight_sales_audit", "2025-05-01", "1", "11.20"),
    ]
    assert run.table("freight_cost_audit").read().count() == 4
    assert get_table_versions() == [1] * 10


def test_parcels_are_priced_by_effective_route_and_weight_band(sandbox):
    route = {"depot_id": 1, "dest_area": "N1"}
    sale = route | {
        "doc_type": "SALE",
        "service": "Ground",
        "ship_date": date(2025, 5, 1),
    }
    sale |= {"recorded_at": MAY_2, "weight_grams": 500}
    variants = [
        {"customer_charge": Decimal(1)},
        {"weight_grams": 501, "doc_type": "CREDIT"},
        {"ship_date": date(2025, 7, 1)},
        {"ship_date": date(2024, 12, 31)},
        {"weight_grams": 1001},
        {"own_shipper": True, "dest_area": None},
        {"doc_type": "sale"},
    ]
    zones = [(date(2025, 1, 1), 9), (date(2025, 1, 1), 1), (date(2025, 7, 1), 2)]
    weight_bands = [(1, 500, 99), (1, 500, 4), (1, 1000, 6), (1, None, 7), (2, 500, 8)]
    run = sandbox.fill(
        freight_parcels=[
            sale | {"parcel_id": i} | overrides for i, overrides in enumerate(variants)
        ]
        + [sale | {"parcel_id": 0, "recorded_at": MAY_1, "weight_grams": 900}],
        freight_routes=[
            route | {"route_id": i, "valid_from": valid_from, "zone_nbr": zone}
            for i, (valid_from, zone) in enumerate(zones)
        ],
        freight_tariffs=[
            {
                "tariff_id": i,
                "service": "Ground",
                "zone_nbr": zone,
                "max_grams": grams,
                "price": price,
            }
            for i, (zone, grams, price) in enumerate(weight_bands)
        ],
    )
    costs_df = parcels.rate_parcels(run)
    assert values(costs_df, "parcel_id", "outcome", "freight_cost", "net_cost") == [
        (0, "priced", 4, 3),
        (1, "priced", -6, -6),
        (2, "priced", 8, 8),
        (3, "no_route", None, None),
        (4, "no_price", None, None),
        (5, "own_shipper", 0, 0),
        (6, "unknown_document", None, None),
    ]
