"""Merge duplicate patient registrations into one master record per person."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.parsing import whole_number
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name
from cryoledger.plans.bank import Biobank
from cryoledger.plans.identity.clusters import assign_person_ids
from cryoledger.workspace import run_concurrently

# Maps each table that gets a person_id to its row count column in the master record.
ROW_COUNT_COLUMNS = {
    "consent_log": "consent_rows",
    "blood_draws": "draw_rows",
    "box_slots": "slot_rows",
    "mets_findings": "mets_rows",
}
_SURVIVORSHIP_FIELDS = ("mrn_number", "name", "birth_date", "sex")


def count_votes(id_key: DataFrame, person_links: DataFrame) -> DataFrame:
    """Count each survivorship field's values across a person's distinct identity rows.

    Each output row holds a value for a single field, with its count in ``votes``.
    """
    mrn_number = whole_number("mrn")
    has_name = F.isnotnull("first_name") & F.isnotnull("last_name")
    candidates = balanced_join(
        id_key.distinct(), person_links, ["pid"], few_on_right=True
    ).select(
        "person_id",
        F.when(mrn_number > 0, mrn_number).alias("mrn_number"),
        F.when(has_name, F.struct("first_name", "last_name")).alias("name"),
        "birth_date",
        "sex",
    )
    grouping_sets = [("person_id", field) for field in _SURVIVORSHIP_FIELDS]
    return candidates.groupingSets(
        grouping_sets, "person_id", *_SURVIVORSHIP_FIELDS
    ).agg(F.count("*").alias("votes"))


def build_master_records(
    person_links: DataFrame, votes: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Return each person's row counts and most frequent value per field (the minimum on ties)."""

    def most_frequent_value(field: str) -> Column:
        sort_key = F.when(F.isnotnull(field), F.struct(-F.col("votes"), field))
        return F.min(sort_key)[field].alias(field)

    count_sources = {"cluster_size": person_links} | {
        ROW_COUNT_COLUMNS[name]: df for name, df in tables.items()
    }
    indicator_dfs = (
        df.selectExpr("person_id", f"true AS {count_col}")
        for count_col, df in count_sources.items()
    )
    counts = (
        union_by_name(indicator_dfs)
        .groupBy("person_id")
        .agg(*(F.count(c).alias(c) for c in count_sources))
    )
    master_values = votes.groupBy("person_id").agg(
        *map(most_frequent_value, _SURVIVORSHIP_FIELDS)
    )
    master_cols = ("mrn_number", "name.*", "birth_date", "sex")
    return counts.join(master_values, "person_id").select(
        "person_id", "cluster_size", *master_cols, *ROW_COUNT_COLUMNS.values()
    )


def merge_duplicate_patients(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build one master record per person and add ``person_id`` to the related tables.

    A single release publishes ``persons``, ``person_links`` (pid to ``person_id``) and each
    ``<table>_by_person``, which contains every source row exactly once. Unregistered pids get a
    null ``person_id``.
    """
    bank = Biobank(spark, data_dir, store_dir)
    id_key = bank.id_key()
    with bank.store.release() as release:
        person_links = release.write(
            "person_links", assign_person_ids(id_key).select("pid", "person_id")
        )

        def write_with_person_id(name: str) -> DataFrame:
            df = balanced_join(
                bank.table(name), person_links, ["pid"], "left", few_on_right=True
            )
            return release.write(f"{name}_by_person", df)

        written_dfs = run_concurrently(
            spark, *(partial(write_with_person_id, name) for name in ROW_COUNT_COLUMNS)
        )
        tables = dict(zip(ROW_COUNT_COLUMNS, written_dfs))
        return release.write(
            "persons",
            build_master_records(
                person_links, count_votes(id_key, person_links), tables
            ),
        )
