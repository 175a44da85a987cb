import os
import tempfile

from ordertide.__main__ import main
from ordertide.jobs import JOBS


def test_job_registry_is_complete():
    assert len(JOBS) == 74
    assert all(callable(f) for f in JOBS.values())


def test_cli_writes_a_result(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "top3")
    main(["category_day_top3", odd_dir, "--out", out])
    assert spark.read.parquet(out).count() > 0
