"""The command line runs a named job and the batch pipeline."""

import os
import shutil

from txnscope.__main__ import main


def test_job_writes_its_rows(spark, small_dir, scratch):
    out = os.path.join(scratch, "label_rate")
    main(["job", "label_rate", "--data", small_dir, "--out", out])
    row = spark.read.parquet(out).collect()[0]
    assert row.labelled > 0 and 0 <= row.fraud_rate_pct <= 100


def test_pipeline_writes_zones_and_summary(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    shutil.copy(os.path.join(small_dir, "payments.parquet"), os.path.join(landing, "payments.parquet"))
    base = os.path.join(scratch, "zones")
    main(["pipeline", "--upload", landing, "--base", base, "--source-name", "payments",
          "--overrides", os.path.join(small_dir, "role_overrides.parquet")])
    summary = spark.read.json(os.path.join(base, "results", "summary")).collect()[0]
    assert summary.source_file == "payments.parquet" and summary.total_scored > 0
    assert sorted(os.listdir(base)) == ["clean", "clean_manifest", "clean_state", "results"]
