"""Per-survey publishing, incremental merge and history upsert."""

from __future__ import annotations

import os
import tempfile

import builders
import pytest
from helpers import assert_same_rows

from eduweave.plans import jobs


class Stopped(Exception):
    """Stands for the loss of the job."""


def test_incremental_merge_equals_full_recompute(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    merged = jobs.incremental_estimates_merge(spark, folder, "2020-06-30 00:00:00").toPandas()
    full = jobs.all_indicators_job(spark, folder).toPandas()
    assert_same_rows(merged, full)
