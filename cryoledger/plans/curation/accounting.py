"""Row count reconciliation between source tables and snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.parsing import timestamp, whole_number
from cryoledger.operators.projection import union_by_name
from cryoledger.operators.validation import first_unparseable_field
from cryoledger.plans.bank import Biobank
from cryoledger.plans.curation import rules
from cryoledger.protocol import CODE_BOOKS, SiteProtocol


def reconcile_row_counts(
    registry_patients: DataFrame,
    consent_log: DataFrame,
    box_slots: DataFrame,
    blood_draws: DataFrame,
    protocol: SiteProtocol = SiteProtocol(),
) -> DataFrame:
    """Count the input and output rows of a refresh by source table and outcome."""
    invalid_code_field = first_unparseable_field(
        {code: (F.col(code), whole_number(code)) for code in CODE_BOOKS}
    )
    is_pid_null = F.isnull("pid")
    outcome_dfs = [
        _count_outcomes(
            "registry_patients",
            registry_patients,
            F.when(rules.in_known_registry(), "kept").otherwise("not_read"),
        ),
        _count_outcomes(
            "consent_log",
            consent_log,
            F.when(~F.col("sheet").isin(*protocol.clinic_sheets), "not_read")
            .when(is_pid_null, "no_pid")
            .when(F.isnotnull(invalid_code_field), "bad_code"),
        ),
        _count_outcomes("box_slots", box_slots, F.when(is_pid_null, "no_pid")),
        _count_outcomes(
            "blood_draws",
            blood_draws,
            F.when(F.isnull("collection_date"), "no_date")
            .when(F.isnull(timestamp("collection_date")), "bad_date")
            .otherwise("kept"),
        ),
    ]
    counts_per_patient = (
        union_by_name(outcome_dfs).groupBy("source_table", "settled", "pid").count()
    )
    key_counts = rules.count_key_rows(rules.build_identity_key(registry_patients))
    return (
        rules.with_key_rows(counts_per_patient, key_counts)
        .selectExpr(
            "source_table",
            "count",
            """coalesce(
                settled,
                CASE key_rows WHEN 0 THEN 'unmatched' WHEN 1 THEN 'kept' ELSE 'multiplied' END
            ) AS outcome""",
            "IF(settled <> 'kept', 0, greatest(key_rows, 1)) AS copies",
        )
        .groupBy("source_table", "outcome")
        .agg(
            F.sum("count").alias("input_rows"),
            F.expr("sum(count * copies) AS output_rows"),
        )
    )


def _count_outcomes(source_table: str, df: DataFrame, outcome: Column) -> DataFrame:
    """Tag rows with their outcome, keeping the pid only where the identity join determines it."""
    outcomes = df.select(
        F.lit(source_table).alias("source_table"), outcome.alias("settled"), "pid"
    )
    return outcomes.withColumn("pid", F.expr("IF(settled IS NULL, pid, NULL)"))


def source_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many source rows are skipped, dropped, rejected, kept or duplicated."""
    bank = Biobank(spark, data_dir)
    tables = ("registry_patients", "consent_log", "box_slots", "blood_draws")
    return reconcile_row_counts(*map(bank.table, tables), bank.protocol)
