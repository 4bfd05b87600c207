"""The survey tables as delivered to the jobs."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

# Table names inside a delivery folder, one Parquet dataset each.
TABLE_FILES = {
    "catalog": "survey_catalog",
    "persons": "person_records",
    "households": "household_records",
    "roster": "roster_responses",
    "labels": "variable_labels",
    "history": "estimate_history",
}


@dataclass(frozen=True)
class SurveyTables:
    """Raw inputs of one run.

    ``catalog`` holds raw control-file rows; ``persons`` and ``households``
    the coded (labelled-file) layout; ``roster`` the text layout read from
    delivered CSV files; ``labels`` the codebook; ``history`` earlier
    published estimates.
    """

    catalog: DataFrame
    persons: DataFrame
    households: DataFrame
    roster: DataFrame
    labels: DataFrame
    history: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "SurveyTables":
        """Read every table of a delivery folder (``<name>.parquet`` each)."""
        frames = {attr: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
                  for attr, name in TABLE_FILES.items()}
        return cls(**frames)

    def with_(self, **frames: DataFrame) -> "SurveyTables":
        """A copy with some tables replaced (for example, filtered person rows)."""
        return replace(self, **frames)
