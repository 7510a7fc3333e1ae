"""Check a site protocol's coverage of the sheets and codes in the consent workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.codes import collection_literal
from cryoledger.functions.parsing import whole_number
from cryoledger.operators.projection import union_by_name
from cryoledger.plans.bank import Biobank
from cryoledger.plans.deliveries.layouts import CONSENT_LAYOUT
from cryoledger.plans.deliveries.loading import decode_consent_books
from cryoledger.protocol import SiteProtocol
from cryoledger.sources.records import field_under
from cryoledger.sources.workbooks import (
    get_rejected_workbooks,
    get_sheet_names,
    extract_sheet_records,
)
from cryoledger.workspace import materialize

_SHEET_KEY = ["site_id", "file_id", "sheet"]


def _sheet_coverage(
    workbooks: DataFrame, entries: DataFrame, protocol: SiteProtocol
) -> DataFrame:
    expected_sheets = F.lit(list(protocol.clinic_sheets))
    status = (
        F.when(~F.array_contains("sheets", F.col("sheet")), "missing")
        .when(F.array_contains(expected_sheets, F.col("sheet")), "listed")
        .otherwise("unlisted")
    )
    sheets = get_sheet_names(workbooks).withColumn(
        "sheet", F.explode(F.array_union("sheets", expected_sheets))
    )
    return (
        union_by_name(
            [
                sheets.select(*_SHEET_KEY, status.alias("status")),
                entries.select(_SHEET_KEY),
            ]
        )
        .groupBy(_SHEET_KEY)
        .agg(
            F.max("status").alias("status"),
            F.count_if(F.isnull("status")).alias("entries"),
        )
    )


def _code_coverage(entries: DataFrame, protocol: SiteProtocol) -> DataFrame:
    header_by_field = {field.name: field.header for field in CONSENT_LAYOUT}
    code_books = {
        header_by_field[name]: dict(codes)
        for name, codes in protocol.code_books.items()
    }
    coded_headers = F.lit(list(code_books))
    cells = F.explode(
        F.map_from_arrays(coded_headers, F.transform(coded_headers, field_under))
    )
    label_lookup = F.try_element_at(
        collection_literal(code_books, "map<string, map<string, string>>"), "field_name"
    )
    return (
        entries.filter(F.col("sheet").isin(*protocol.clinic_sheets))
        .select(*_SHEET_KEY, cells.alias("field_name", "cell"))
        .filter("cell IS NOT NULL")
        .withColumn("number", whole_number("cell").cast("string"))
        .groupBy(
            *_SHEET_KEY,
            "field_name",
            "number",
            F.coalesce("number", "cell").alias("code"),
        )
        .agg(F.count("*").alias("entries"))
        .withColumn("label", F.try_element_at(label_lookup, "number"))
        .selectExpr(
            "*",
            """CASE WHEN number IS NULL THEN 'bad_code'
                    WHEN label IS NULL THEN 'unknown_code'
                    ELSE 'decoded' END AS status""",
        )
    )


def protocol_coverage(workbooks: DataFrame, protocol: SiteProtocol) -> DataFrame:
    """Count entries (rows with a PID) per sheet, and per code on sheets listed in the protocol."""
    entries = extract_sheet_records(workbooks).filter(field_under("PID").isNotNull())
    coverage = union_by_name(
        [
            _sheet_coverage(workbooks, entries, protocol),
            _code_coverage(entries, protocol),
        ]
    )
    return coverage.select(
        *_SHEET_KEY, "field_name", "code", "status", "label", "entries"
    )


def check_site_protocol(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    protocol: SiteProtocol | None = None,
) -> DataFrame:
    """Report which consent workbook sheets and codes a protocol covers, before a refresh.

    A sheet's status is ``listed``, ``unlisted`` or ``missing``. A code's status is ``decoded``,
    ``unknown_code`` or, if it is not an integer, ``bad_code``. Unreadable workbooks are reported in
    ``unreadable_consent_books``.
    """
    bank = Biobank(spark, data_dir, store_dir, protocol)
    workbooks = materialize(
        decode_consent_books(bank.table("workbook_files"), sheets=None)
    )
    bank.store.report("unreadable_consent_books", get_rejected_workbooks(workbooks))
    return protocol_coverage(workbooks, bank.protocol)
