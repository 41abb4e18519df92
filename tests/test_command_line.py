"""The command line runs an export and a request batch in the current session."""

from __future__ import annotations

import json

from lake_export.__main__ import main
from lake_export.session import run_dir


def test_export_command(spark, sf, capsys):
    dest = run_dir(spark, "test_cli")
    assert main(["export", "--lake", sf, "--dataset", "refunds", "--start", "2024-01-10T00:00:00Z",
                 "--end", "2024-01-12T00:00:00Z", "--dest", dest, "--run-id", "cli1"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["rows_after"] > 0 and out["min_key"] == "20240110" and "cli1" in out["folder"]


def test_requests_command(spark, sf, capsys):
    dest = run_dir(spark, "test_cli_batch")
    assert main(["requests", "--lake", sf, "--requests", f"{sf}/export_requests.parquet", "--dest", dest,
                 "--as-of", "2024-04-01T00:00:00Z"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out.get("exported", 0) > 0
