"""Coverage checks for patients present in some source tables but missing from others."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.operators.projection import union_by_name
from cryoledger.plans.bank import Biobank

# Maps each output count column to its source table.
_COUNTED_TABLES = {
    "registry_rows": "registry_patients",
    "consent_rows": "consent_log",
    "draw_rows": "blood_draws",
    "slot_rows": "box_slots",
    "mets_rows": "mets_findings",
}


def count_rows_per_patient(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per PID in each table, using the keys of ``tables`` as output column names."""
    tagged_pids = union_by_name(
        table.selectExpr("pid", f"{index} AS source")
        for index, table in enumerate(tables.values())
    )
    count_exprs = [
        F.expr(f"count_if(source = {i}) AS {name}") for i, name in enumerate(tables)
    ]
    return tagged_pids.filter("pid IS NOT NULL").groupBy("pid").agg(*count_exprs)


def pid_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs that appear in a source table but lack a registry or consent entry."""
    bank = Biobank(spark, data_dir)
    counts = count_rows_per_patient(
        {name: bank.table(table) for name, table in _COUNTED_TABLES.items()}
    )
    return counts.filter("registry_rows = 0 OR consent_rows = 0")
