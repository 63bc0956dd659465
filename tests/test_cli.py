"""Command-line entry point."""

from __future__ import annotations

from strata.__main__ import main


def test_job_gate_and_unknown(spark, root, capsys):
    src = f"{root}/sf0.001"
    assert main(["job", "list_dropped_sheet_lines", src, "--rows", "2"]) == 0
    assert "metas_municipios" in capsys.readouterr().out
    assert main(["job", "no_such_job", src]) == 2
    # The sample tables are small and dirty, so volume and uniqueness checks fail.
    assert main(["gate", src]) == 1
