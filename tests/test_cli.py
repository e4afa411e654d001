"""The command line writes the consolidated CSV and a resumable monthly history."""

from __future__ import annotations

import os
import tempfile

from labtally.__main__ import main


def test_report_and_backfill_commands(spark, data_root, capsys):
    tables = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="labtally-cli-")
    main(["report", "--tables", tables, "--out", f"{root}/report", "--as-of", "2025-08-31 12:00:00"])
    assert "usage_report.csv" in os.listdir(f"{root}/report")
    main(["backfill", "--tables", tables, "--history", f"{root}/history", "--first", "2025-07", "--last", "2025-08"])
    main(["backfill", "--tables", tables, "--history", f"{root}/history", "--first", "2025-06", "--last", "2025-08"])
    out = capsys.readouterr().out
    assert "history holds 2 months" in out and "history holds 3 months" in out
