"""Run a job by name, defaulting ``today`` to the end date of the sample data."""

import inspect
from datetime import date

from pyspark.sql import DataFrame

from cryoledger.jobs import JOBS

SAMPLE_TODAY = date(2024, 7, 1)


def run_job(name: str, *args, **kwargs) -> DataFrame:
    if "today" in inspect.signature(JOBS[name]).parameters:
        kwargs.setdefault("today", SAMPLE_TODAY)
    return JOBS[name](*args, **kwargs)
