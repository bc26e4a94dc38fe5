"""Writers: one quoted sorted CSV per report, scenario folders, word count lines and table round trips."""

from __future__ import annotations

import glob
import os

import pytest
from tests.fixtures import write_tables
from tollway.plans import  sensitivity, text


def test_scenario_with_infinite_rate_is_rejected(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "tables"))
    spark.createDataFrame(
        [(1, "bad", 0.25, float("inf"), 1.0, 1.5, 1.8, 2.0)],
        "scenario_id BIGINT, tariff_id STRING, tolerance DOUBLE, rate_11 DOUBLE, rate_12 DOUBLE, rate_13 DOUBLE, rate_14 DOUBLE, rate_15 DOUBLE",
    ).write.parquet(os.path.join(root, "tariff_scenarios.parquet"))
    with pytest.raises(Exception, match="invalid rate"):
        sensitivity.scenario_sweep(spark, root).collect()
