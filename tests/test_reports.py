"""Test catalog profiling, generic data quality rules and CSV uploads."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from ledgerkit.catalog.profile import catalog_columns, catalog_tables
from ledgerkit.export import CHAIN, STORED_TABLES
from ledgerkit.quality import rules
from ledgerkit.quality.bounds import Expectations, bounds_report
from ledgerkit.quality.layout import check_table_layout, layout_report
from ledgerkit.quality.transfers import duplicate_events, quarantine
from ledgerkit.session import local_frame
from ledgerkit.sources.uploads import FUND_WALLETS, load_fund_wallets, read_lines
from tests.builders import address, block, block_time, table
from tests.support import to_sorted_rows


def test_table_profiles_match_parquet_files(spark, export, data_dir):
    profiles = {
        row.table_name: row for row in catalog_tables(spark, data_dir).collect()
    }
    assert profiles.keys() == STORED_TABLES.keys()
    for name, span in zip(STORED_TABLES, export.committed(*STORED_TABLES)):
        path = Path(export.path(STORED_TABLES[name]))
        arrow_table = pq.read_table(path)
        bounds = [None, None]
        if "block_number" in arrow_table.schema.names:
            bounds = pc.min_max(arrow_table["block_number"]).as_py().values()
        expected = (
            "block",
            span.first,
            span.last,
            *arrow_table.shape,
            *bounds,
            1,
            path.stat().st_size,
        )
        assert profiles[name][1:] == expected


def test_column_profiles_match_parquet_files(spark, export, data_dir):
    profiles = to_sorted_rows(catalog_columns(spark, data_dir))
    index_column_counts = dict(
        export["warehouse_tables"].select("table_name", "index_columns").collect()
    )
    expected = [
        (
            name,
            column,
            position,
            dtype,
            position if position <= index_column_counts[name] else None,
            pq.read_table(export.path(source))[column].null_count,
        )
        for name, source in STORED_TABLES.items()
        for position, (column, dtype) in enumerate(export[source].dtypes, start=1)
    ]
    assert [row[:-1] for row in profiles] == sorted(expected)
    examples = [row[-1] for row in profiles]
    assert "NULL" in examples and max(map(len, examples)) <= 80


def test_layout_checks_report_failures_without_raising(spark, export, data_dir):
    for name, schema_ok, _, leading_ok, *partitions in to_sorted_rows(
        check_table_layout(spark, data_dir)
    ):
        dates = sorted(
            day for day, in export[name].select("block_date").distinct().collect()
        )
        assert schema_ok and leading_ok == (name == "token_transfers")
        assert partitions == [
            len(dates),
            f"block_date={dates[0]}",
            f"block_date={dates[-1]}",
        ]


def test_type_mismatch_fails_schema_check(spark, warehouse):
    stored_table = warehouse.stored("test.ids")
    stored_table.overwrite(spark.range(1))
    report_df = layout_report(spark, {"ids": stored_table}, {"ids": "id int"}, ["id"])
    assert to_sorted_rows(report_df) == [("ids", False, "id", True, 0, None, None)]


def test_rules_allow_violations_within_tolerance(spark):
    checks = [
        rules.Rule("few", "id < 1", tolerated=0.1),
        rules.Rule("many", "id < 2", rules.WARN, tolerated=0.1),
        rules.Rule("unknown", "id = NULL"),
    ]
    assert to_sorted_rows(rules.check_rules(spark.range(10), checks)) == [
        ("few", 10, 1, "pass"),
        ("many", 10, 2, "warn"),
        ("unknown", 10, 0, "pass"),
    ]


def test_tolerance_is_relative_for_values_above_one(spark):
    cases = [
        (1e9 + 1, 1e9, False),
        (0.0, 1e-7, False),
        (0.0, 1e-5, True),
        (None, 1.0, True),
    ]
    cases.append((float("nan"), 1.0, True))
    df = local_frame(spark, cases, "a double, b double, off boolean")
    assert df.filter(f"({rules.exceeds_tolerance('a', 'b', 1e-6)}) != off").isEmpty()


def test_duplicate_events_conflict_only_when_content_differs(spark):
    cases = [
        ({"value": float("nan")}, {"value": float("nan")}, False),
        ({"value": 0.0}, {"value": -0.0}, False),
        ({"value": float("nan")}, {}, True),
        ({"symbol": ""}, {}, True),
        ({"tx_from": "a"}, {"tx_to": "a"}, True),
    ]
    rows = [
        block(
            1,
            tx_hash="0x1",
            evt_index=event_index,
            updated_time=block_time(load_index),
            **fields,
        )
        for event_index, (*versions, _) in enumerate(cases)
        for load_index, fields in enumerate(versions)
    ]
    duplicates = to_sorted_rows(
        duplicate_events(table(spark, "token_transfers", rows * 2))
    )
    assert [(row[2], row[3], row[-1]) for row in duplicates] == [
        (4, 2, case[-1]) for case in cases
    ]


def test_every_event_is_either_clean_or_quarantined(export, warehouse):
    quarantined_df = quarantine(
        export.mount(warehouse, CHAIN.transfers), CHAIN.transfers
    )
    clean_df = warehouse.table(f"{CHAIN.transfers}_clean").read()
    keys = ["tx_hash", "evt_index"]
    events_df = export["token_transfers"].select(keys).distinct()
    assert to_sorted_rows(
        clean_df.select(keys).union(quarantined_df.select(keys))
    ) == to_sorted_rows(events_df)


def test_upload_overwrites_wallets_and_records_rejection_reasons(
    spark, warehouse, tmp_path
):
    # Synthetic upload with intentionally malformed lines.
    reason_by_line = {
        "issuer,address,etf_ticker,track_inflow,track_outflow,inverse_values": "bad_address",
        f' "A, ""B"" \\ C" , {address(1)} ,"T",TRUE, false ,False': None,
        f"\t#1 Fund,{address(2)},T,true,true,true": None,
        f'"",{address(3)},T,true,true,true': None,
        "": "blank_line",
        f"Late,{address(1)},T,true,true": "wrong_field_count",
        f"Late,{address(1)},T,true,true,true,": "wrong_field_count",
        f'Late,{address(1)}," ",true,true,true': "empty_ticker",
        f"Late,{address(1)},T,true,,true": "bad_flag",
    }
    csv_path = tmp_path / "wallets.csv"
    csv_path.write_text("\r\n".join(reason_by_line) + "\r\n")
    for _ in range(2):
        assert to_sorted_rows(
            load_fund_wallets(warehouse, read_lines(spark, str(csv_path)))
        ) == [
            (address(1), 'A, "B" \\ C', "T", True, False, False, 2),
            (address(2), "\t#1 Fund", "T", True, True, True, 3),
            (address(3), None, "T", True, True, True, 4),
        ]
    rejected_df = warehouse.table(f"{FUND_WALLETS}_rejected").read()
    assert [row[-1] for row in to_sorted_rows(rejected_df)] == list(
        filter(None, reason_by_line.values())
    )


def test_symbol_expectations_override_inferred_values(spark):
    cases = [("A", 18, 5.0)] * 2 + [
        ("A", 6, 5.0),
        ("B", 2, float("nan")),
        ("B", None, 1.0),
    ]
    rows = [
        block(n, symbol=s, decimals=d, value=v) for n, (s, d, v) in enumerate(cases)
    ]
    expectations = Expectations(
        blocks_per_day=(5, 5), decimals={"A": 6}, values={"A": (1, 5)}
    )
    assert to_sorted_rows(
        bounds_report(table(spark, "token_transfers", rows), expectations)
    ) == [
        ("blocks_per_day", "2025-01-01", None, 5, 5, True),
        ("symbol_decimals", "A", 6, 3, 2, False),
        ("symbol_decimals", "B", 2, 2, 1, False),
        ("symbol_values", "A", 6, 3, 1, True),
        ("symbol_values", "B", 2, 2, 0, False),
    ]
