"""Default dates and output location for the built-in queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from tallywatch.storage import Folder, create_scratch_folder

RUN_DATE = date(2024, 1, 31)
NOW = datetime(2024, 1, 30, 12, 37)
AUDIT_TIME = datetime(2024, 1, 31, 23)
# Arrival-time cutoffs that split the historical data into incremental loads.
LOAD_CUTOFFS = (datetime(2024, 1, 17), datetime(2024, 1, 30))
# Detectors are trained on incident tickets from before this date.
TRAINING_CUTOFF = date(2024, 1, 20)


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return the folder at ``output``, or a new scratch folder in shared storage if it is unset."""
    return Folder(spark, output) if output else create_scratch_folder(spark, "output")
