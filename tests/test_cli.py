"""The command line runs each job end to end on log tables."""

from __future__ import annotations

import glob

from adtide import cli
from tests.conftest import data_dir


def test_cli_jobs_write_their_outputs(spark, tmp_root):
    d = data_dir("sf0.01")
    assert cli.main(["enrich", "--events", f"{d}/event_log.parquet",
                     "--impressions", f"{d}/impression_log.parquet",
                     "--first", "2026030100", "--last", "2026030102",
                     "--matched", f"{tmp_root}/m", "--unmatched", f"{tmp_root}/u",
                     "--rejected", f"{tmp_root}/r"]) == 0
    assert glob.glob(f"{tmp_root}/m/pday=20260301/phour=0*/part-*")
    assert cli.main(["rollup", "--report", f"{d}/report_base.parquet", "--start", "20260228",
                     "--end", "20260301", "--out", f"{tmp_root}/rollup"]) == 0
    assert glob.glob(f"{tmp_root}/rollup/pday=20260228/client_id=*/*.orc")
    assert cli.main(["publish", "--lines", f"{d}/event_log.parquet", "--hour", "2026030101",
                     "--topic", "vcvr", "--outbox", f"{tmp_root}/outbox"]) == 0
    assert spark.read.parquet(f"{tmp_root}/outbox").count() > 0
