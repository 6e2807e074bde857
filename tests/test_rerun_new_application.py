"""A refresh rerun by a new application on the same warehouse folder, whose catalog has
forgotten the first run's tables, neither fails on the leftover folders nor appends to them."""

import json
import os
import subprocess
import sys

RUN = r"""
import json, sys
from refinery.session import local_session
from refinery.sources.extracts import read_extracts
from refinery.plans.refresh import full_refresh, published_tables, table_fingerprint
spark = local_session(cores=2, shuffle_partitions=2)
spark.sparkContext.setLogLevel("ERROR")
data_dir, root = sys.argv[1], sys.argv[2]
counts = {r.table_name: r.row_count for r in full_refresh(spark, read_extracts(spark, data_dir), root, "anime", "public").collect()}
prints = {t: [str(v) for v in table_fingerprint(spark.table(n)).first()] for t, n in published_tables("anime", "public").items()}
described = bool(spark.catalog.getTable("anime.all_anime").description)
print("RESULT " + json.dumps({"counts": counts, "prints": prints, "described": described}))
"""


def run_once(data_dir, root):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run(
        [sys.executable, "-c", RUN, data_dir, root], cwd=repo, capture_output=True, text=True, timeout=900,
        env={**os.environ, "PYTHONPATH": repo},
    )
    assert out.returncode == 0, out.stderr[-2000:]
    line = next(x for x in out.stdout.splitlines() if x.startswith("RESULT "))
    return json.loads(line[len("RESULT "):])


def test_second_application_publishes_the_same_tables(smallest, tmp_path):
    root = str(tmp_path / "warehouse")
    first = run_once(smallest, root)
    second = run_once(smallest, root)
    assert len(first["counts"]) == 8
    assert first["counts"] == second["counts"]
    assert first["prints"] == second["prints"]
    assert second["described"]
