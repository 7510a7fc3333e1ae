"""Reconcile draw records with the freezer sheets and the consent log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.parsing import timestamp
from cryoledger.functions.specimens import standardize_processing_type
from cryoledger.functions.text import normalize_id
from cryoledger.operators.projection import union_by_name
from cryoledger.plans.bank import Biobank
from cryoledger.protocol import PROCESSING_TYPES


def reconcile_specimens(draws: DataFrame, box_slots: DataFrame) -> DataFrame:
    """Compare draws and slots by specimen ID, ignoring case and leading or trailing spaces.

    The tables are unioned and aggregated once, which avoids join fan-out on duplicate IDs.
    """
    sources = [
        draws.selectExpr(
            "sp_id AS id", "pid", "date(collection_date) AS day", "true AS drawn"
        ),
        box_slots.selectExpr(
            "specimen_id AS id", "pid", "date(collection_date) AS day", "false AS drawn"
        ),
    ]
    return (
        union_by_name(sources)
        .filter("trim(id) <> ''")
        .groupBy(normalize_id("id").alias("specimen_key"))
        .agg(
            F.expr("count_if(drawn) AS draw_rows"),
            F.expr("count_if(NOT drawn) AS slot_rows"),
            F.expr("""CASE WHEN count_if(NOT drawn) = 0 THEN 'draw_only'
                        WHEN count_if(drawn) = 0 THEN 'freezer_only'
                        WHEN min(pid) < max(pid) THEN 'pid_mismatch'
                        WHEN min(day) < max(day) THEN 'date_mismatch'
                        ELSE 'ok' END AS status"""),
        )
    )


def find_stale_log_dates(consent_entries: DataFrame, draws: DataFrame) -> DataFrame:
    """Find tracked patients whose manually logged last blood date differs from their last draw."""
    latest_logged = consent_entries.groupBy("pid").agg(
        F.to_date(F.max(timestamp("most_recent_blood"))).alias("logged_day")
    )
    latest_drawn = draws.groupBy("pid").agg(
        F.to_date(F.max("collection_date")).alias("drawn_day")
    )
    return (
        latest_logged.join(latest_drawn, "pid", "left")
        .filter("logged_day IS DISTINCT FROM drawn_day")
        .selectExpr(
            "*",
            """CASE WHEN logged_day IS NULL THEN 'not_logged'
                    WHEN drawn_day IS NULL THEN 'no_draw'
                    WHEN logged_day < drawn_day THEN 'log_behind'
                    ELSE 'log_ahead' END AS status""",
        )
    )


def propose_synonyms(draws: DataFrame, box_slots: DataFrame) -> DataFrame:
    """Map each unknown draw type to its specimens' most frequent standard type in ``box_slots``."""
    known_types = list(PROCESSING_TYPES.values())
    unmapped_draws = (
        draws.filter(~F.col("proc_type").isin(known_types))
        .groupBy("proc_type", "sp_id")
        .agg(F.count("*").alias("draw_rows"))
    )
    slot_type_flags = (
        box_slots.withColumn("boxed_as", standardize_processing_type("processing_type"))
        .groupBy(F.col("specimen_id").alias("sp_id"))
        .agg(
            *(
                F.expr(f"bool_or(boxed_as = '{t}') AS {c}")
                for c, t in PROCESSING_TYPES.items()
            )
        )
    )
    # Negate the counts so least() picks the most frequent type, breaking ties by name.
    candidates_sql = ", ".join(
        f"struct(-{c} AS rank, '{t}' AS type)" for c, t in PROCESSING_TYPES.items()
    )
    return (
        unmapped_draws.join(slot_type_flags, "sp_id", "left")
        .groupBy("proc_type")
        .agg(
            F.sum("draw_rows").alias("draw_rows"),
            *(F.count_if(column).alias(column) for column in PROCESSING_TYPES),
        )
        .withColumn("winner", F.expr(f"least({candidates_sql})"))
        .selectExpr(
            "proc_type",
            "draw_rows",
            "IF(winner.rank < 0, winner.type, NULL) AS suggested_type",
            "-winner.rank AS votes",
            f"{' + '.join(PROCESSING_TYPES)} AS all_votes",
        )
    )


def reconcile_draws_aliquots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the draw records with the freezer sheets for each specimen."""
    bank = Biobank(spark, data_dir)
    return reconcile_specimens(bank.draws(), bank.table("box_slots"))


def stale_recent_blood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the consent log's manually entered ``most_recent_blood`` against the draw records."""
    bank = Biobank(spark, data_dir)
    return find_stale_log_dates(bank.consent_entries(), bank.draws())


def suggest_proc_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose synonyms for unknown processing types based on the types in the freezer sheets."""
    bank = Biobank(spark, data_dir)
    return propose_synonyms(bank.draws(), bank.table("box_slots"))
