"""Data for the six charts in the weekly meeting report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.codes import map_lookup
from cryoledger.operators.projection import union_by_name
from cryoledger.plans.bank import Biobank
from cryoledger.plans.reports.accruals import BREAKDOWNS, compute_cumulative_accruals
from cryoledger.plans.reports.samples import (
    compute_cumulative_samples,
    get_distinct_samples,
)
from cryoledger.protocol import DISEASES, SiteProtocol
from cryoledger.workspace import run_concurrently

SECTIONS = {
    name: number for number, name in enumerate([*BREAKDOWNS, *DISEASES], start=1)
}
_COLUMNS = ("section_name", "series", "period_end", "cumulative_count")


def build_report_sections(draws: DataFrame, tracking: DataFrame) -> DataFrame:
    """Union enrolment by disease and by clinic with per-disease sample curves, in long format."""

    def build_enrolment_section(breakdown: str, group_col: str) -> DataFrame:
        return compute_cumulative_accruals(tracking, group_col).select(
            F.lit(breakdown), "*"
        )

    parts = run_concurrently(
        draws.sparkSession,
        *(
            partial(build_enrolment_section, *breakdown)
            for breakdown in BREAKDOWNS.items()
        ),
        lambda: compute_cumulative_samples(get_distinct_samples(draws, tracking)),
    )
    return (
        union_by_name(part.toDF(*_COLUMNS) for part in parts)
        .select(map_lookup("section_name", SECTIONS).alias("section_no"), *_COLUMNS)
        .filter("section_no IS NOT NULL")
    )


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
    protocol: SiteProtocol | None = None,
) -> DataFrame:
    """Refresh draws and tracking, then publish the six sections of the weekly report.

    The stored identity key is not refreshed. ``weekly_report`` is partitioned by section.
    """
    bank = Biobank(spark, data_dir, store_dir, protocol)
    bank.rebuild("draws", "tracking", strict=strict)
    sections = build_report_sections(*bank.snapshots("draws", "tracking"))
    published = bank.store.publish(
        "weekly_report", sections, ["section_no", "section_name"]
    )
    return published.select(sections.columns)
