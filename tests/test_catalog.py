"""The job catalog and the command line."""

import inspect

from riskline.__main__ import main
from riskline.catalog import JOBS


def test_every_job_takes_a_session_and_a_folder():
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert sorted(capsys.readouterr().out.split()) == sorted(JOBS)


def test_run_writes_a_result(tmp_path):
    import os
    import subprocess
    import sys

    import pyarrow.parquet as pq

    from tests.conftest import data_dir
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = tmp_path / "shape"
    done = subprocess.run([sys.executable, "-m", "riskline", "run", "table_shape", data_dir("sf0.001"),
                           "--out", str(out), "--master", "local[2]"], cwd=root, capture_output=True,
                          timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(str(out)).to_pylist()
    assert table[0]["columns"] == 12 and table[0]["rows"] > 0
