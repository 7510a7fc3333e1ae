"""Pseudonymized specimen catalogue for external researchers, without identifiers or dates."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.functions.pseudonyms import hmac_sha256
from cryoledger.functions.specimens import valid_volume_or_null
from cryoledger.plans.bank import Biobank
from cryoledger.plans.consent.history import consenting_patients

SECRET_ENV_VAR = "CRYOLEDGER_RELEASE_SECRET"


def generate_donor_codes(patients: DataFrame, secret: str) -> DataFrame:
    """Map each PID to an HMAC ``donor_code``, which requires the secret to compute or verify."""
    code = hmac_sha256(patients.sparkSession, F.expr("string(pid)"), secret)
    return patients.select(code.alias("donor_code"), "pid")


def build_catalogue(available_aliquots: DataFrame, donor_codes: DataFrame) -> DataFrame:
    """Aggregate stock by donor code, type and days since the donor's first catalogued sample.

    The window leaves rows partitioned and sorted by donor code, so row order does not leak PIDs.
    """
    first_day = F.min("day").over(Window.partitionBy("donor_code"))
    return (
        available_aliquots.dropna(subset=["collection_date", "processing_type"])
        .groupBy("pid", F.to_date("collection_date").alias("day"), "processing_type")
        .agg(
            F.count("*").alias("available_count"),
            F.sum(valid_volume_or_null()).alias("volume_ml"),
        )
        .join(donor_codes, "pid")
        .select(
            "donor_code",
            F.datediff("day", first_day).alias("study_day"),
            "processing_type",
            "available_count",
            "volume_ml",
        )
    )


def coded_specimen_release(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    secret: str | None = None,
) -> DataFrame:
    """Publish the catalogue of consented, available specimens with pseudonymized donor IDs.

    ``specimen_catalogue`` may be shared externally. ``donor_code_links`` re-identifies patients
    and must stay within the biobank. ``secret`` defaults to the ``CRYOLEDGER_RELEASE_SECRET``
    environment variable.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(f"Pass a secret or set {SECRET_ENV_VAR}.")
    bank = Biobank(spark, data_dir, store_dir)
    donor_codes = generate_donor_codes(
        consenting_patients(bank.consent_entries()), secret
    )
    with bank.store.release() as release:
        catalogue = release.write(
            "specimen_catalogue",
            build_catalogue(bank.available_aliquots(), donor_codes),
        )
        baseline_rows = catalogue.filter("study_day = 0")
        release.write(
            "donor_code_links",
            donor_codes.join(baseline_rows, "donor_code", "left_semi"),
        )
    return catalogue
