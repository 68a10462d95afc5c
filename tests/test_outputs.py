"""What an application leaves in the shared output folder."""

import os
import subprocess
import sys

from conftest import ROOT

JOB = """
import sys
from pyspark.sql import SparkSession
from fareline.plans.kpis import approx_kpi_daily, kpi_build, kpi_daily
from fareline.sources.files import cut_lineage

data, shared, kept = sys.argv[1:]
builder = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
spark = builder.config("spark.checkpoint.dir", shared).getOrCreate()
kpi_daily(spark, data).collect()
approx_kpi_daily(spark, data).collect()
kpi_build(spark, data, out_dir=kept).collect()
try:
    cut_lineage(spark.sql("select raise_error('stopped')")).collect()
except Exception:
    print("failed as meant")
"""


def test_only_results_are_left(sf0001, tmp_path):
    shared, kept = tmp_path / "shared", tmp_path / "kept"
    done = subprocess.run([sys.executable, "-c", JOB, sf0001, str(shared), str(kept)], cwd=ROOT, env=os.environ | {"PYTHONPATH": ROOT}, capture_output=True, text=True, timeout=300)
    assert "failed as meant" in done.stdout, done.stderr[-2000:]
    assert len(list(kept.glob("*/*.csv"))) == 8
    assert not [p for p in shared.rglob("*") if p.is_file()]
