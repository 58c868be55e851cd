"""Manual CSV uploads, such as the list of wallets that belong to exchange-traded funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import Export
from ledgerkit.functions.words import is_address
from ledgerkit.operators.dedupe import latest_by
from ledgerkit.warehouse.tables import Warehouse

FUND_WALLETS = "ext_upload.etf_address"

_FLAGS = ("track_inflow", "track_outflow", "inverse_values")
_WALLET_FIELDS = ("issuer", "address", "etf_ticker", *_FLAGS)
# Spaces before a field's opening quote would make the CSV reader treat the quote as a literal.
_PADDED_FIELD = r'\G *((?:"(?:[^"]++|"")*+")?[^,]*,?)'


def upload_csv(warehouse: Warehouse, path: str, schema: str, table: str) -> DataFrame:
    """Overwrite a table from a CSV file with a header, failing on any malformed record."""
    df = warehouse.spark.read.csv(
        path, schema, header=True, escape='"', mode="FAILFAST"
    )
    return warehouse.stored(table).overwrite(df).read()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a small text file into ``line_no`` (1-based) and ``line_text`` columns."""
    text = spark.read.text(path, wholetext=True)
    lines = text.selectExpr(
        r"posexplode(split(regexp_replace(value, r'\r?\n\z', ''), r'\r?\n'))"
    )
    return lines.selectExpr("pos + 1L AS line_no", "col AS line_text")


def validate_wallet_lines(lines: DataFrame) -> DataFrame:
    """Parse wallet CSV lines into trimmed fields, with a rejection ``reason`` for invalid lines."""
    schema = ", ".join(f"{name} string" for name in (*_WALLET_FIELDS, "unparsed"))
    parse_expr = f"""from_csv(
        regexp_replace(line_text, r'{_PADDED_FIELD}', '$1'),
        '{schema}',
        map('escape', '"', 'columnNameOfCorruptRecord', 'unparsed'))"""
    has_valid_flags = " AND ".join(
        f"lower({flag}) IN ('true', 'false')" for flag in _FLAGS
    )
    # inline_outer stops Spark from parsing each field separately, which would miss extra fields.
    return (
        lines.selectExpr("*", f"inline_outer(array({parse_expr}))")
        .selectExpr(
            "line_no",
            "line_text",
            "unparsed",
            *(f"nullif(trim({name}), '') AS {name}" for name in _WALLET_FIELDS),
        )
        .selectExpr(
            "* EXCEPT (unparsed)",
            f"""CASE WHEN trim(line_text) = '' THEN 'blank_line'
                WHEN unparsed IS NOT NULL THEN 'wrong_field_count'
                WHEN ({is_address("address")}) IS NOT TRUE THEN 'bad_address'
                WHEN etf_ticker IS NULL THEN 'empty_ticker'
                WHEN ({has_valid_flags}) IS NOT TRUE THEN 'bad_flag' END AS reason""",
        )
    )


def parse_fund_wallets(lines: DataFrame) -> DataFrame:
    """Return one typed row per wallet address, keeping its last valid line."""
    valid_df = validate_wallet_lines(lines).filter("reason IS NULL")
    typed_df = valid_df.selectExpr(
        "lower(address) AS address",
        "issuer",
        "etf_ticker",
        *(f"lower({flag}) = 'true' AS {flag}" for flag in _FLAGS),
        "line_no",
    )
    return latest_by(typed_df, ["address"], "line_no")


def load_fund_wallets(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the wallet table from an upload and write rejected lines to a separate table."""
    rejected_df = validate_wallet_lines(lines).filter("reason IS NOT NULL")
    warehouse.stored(f"{FUND_WALLETS}_rejected").overwrite(
        rejected_df.select("line_no", "line_text", "reason")
    )
    return warehouse.stored(FUND_WALLETS).overwrite(parse_fund_wallets(lines)).read()


def load_etf_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded list of fund wallets and return the stored table."""
    return load_fund_wallets(
        Warehouse.scratch(spark), Export(spark, data_dir)["etf_csv_lines"]
    )
