"""Biobank batch jobs, organized by domain.

Each module defines its logic as DataFrame transformations, then applies them to the biobank's
tables in jobs: functions of ``(spark, data_dir)`` that return a DataFrame. A ``.sql`` file next to
the module, named after the job, is an independent reference implementation used by the tests.
"""
