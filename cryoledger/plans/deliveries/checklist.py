"""Check that each site has delivered everything required for a refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.operators.projection import union_by_name
from cryoledger.plans.bank import Biobank
from cryoledger.plans.deliveries import layouts, loading
from cryoledger.protocol import SiteProtocol
from cryoledger.sources.csv_files import read_headers
from cryoledger.sources.workbooks import get_file_statuses

_EXPECTED_FILES = [*layouts.CSV_FILES, layouts.CONSENT_BOOK, layouts.FREEZER_BOOK]


def delivery_statuses(
    csv_files: DataFrame,
    workbook_files: DataFrame,
    headers: DataFrame,
    workbook_statuses: DataFrame,
) -> DataFrame:
    """Mark each site's expected files as ``missing``, ``unreadable``, ``incomplete`` or ``ok``.

    ``headers`` contains the headers of each expected CSV file. For an incomplete file, ``lacking``
    lists the missing headers or sheets.
    """
    file_name = F.col("file_name")
    required_headers = F.when(
        file_name.isin(*layouts.ID_KEY_FILES),
        F.lit(list(layouts.REQUIRED_ID_KEY_HEADERS)),
    ).when(
        file_name.isin(*layouts.DRAW_FILES), F.lit(list(layouts.REQUIRED_DRAW_HEADERS))
    )
    csv_checks = headers.select(
        "site_id",
        "file_name",
        F.isnotnull("headers").alias("readable"),
        F.array_except(required_headers, "headers").alias("absent"),
    )
    workbook_checks = workbook_statuses.selectExpr(
        "site_id", "file_name", "error IS NULL AS readable", "missing_sheets AS absent"
    )
    sites = (
        csv_files.select("site_id").union(workbook_files.select("site_id")).distinct()
    )
    expected_files = sites.withColumn("file_name", F.explode(F.lit(_EXPECTED_FILES)))
    # If a site delivered duplicate file names, report the worst result.
    check_result_sql = (
        "IF(readable IS NULL, NULL, struct(NOT readable AS unreadable, absent))"
    )
    return (
        union_by_name([expected_files, csv_checks, workbook_checks])
        .groupBy("site_id", "file_name")
        .agg(F.expr(f"max({check_result_sql}) AS found"))
        .selectExpr(
            "site_id",
            "file_name",
            """CASE WHEN found IS NULL THEN 'missing'
                    WHEN found.unreadable THEN 'unreadable'
                    WHEN size(found.absent) > 0 THEN 'incomplete'
                    ELSE 'ok' END AS status""",
            "nullif(array_join(found.absent, ','), '') AS lacking",
        )
    )


def check_deliveries(
    spark: SparkSession, data_dir: str, *, protocol: SiteProtocol | None = None
) -> DataFrame:
    """Report each site's missing files, headers and sheets before a refresh."""
    bank = Biobank(spark, data_dir, protocol=protocol)
    csv_files = bank.table("csv_files")
    workbook_files = bank.table("workbook_files")
    headers = read_headers(
        csv_files.filter(F.col("file_name").isin(*layouts.CSV_FILES))
    )
    decoded = [
        loading.decode_consent_books(workbook_files, bank.protocol.clinic_sheets),
        loading.decode_freezer_books(workbook_files, verdicts_only=True),
    ]
    return delivery_statuses(
        csv_files, workbook_files, headers, get_file_statuses(union_by_name(decoded))
    )
