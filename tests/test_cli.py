"""The command-line runner lists the jobs and runs one."""

from yieldlens.__main__ import _jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("yield_by_fab_and_type", "curate_test_events", "refresh_and_summarize", "first_pass_yield"):
        assert name in out
    assert all((fn.__doc__ or "").strip() for fn in _jobs().values())


def test_run_prints_a_report(spark, sf0001, capsys):
    assert main(["run", "fab_summary", sf0001, "--show", "5"]) == 0
    out = capsys.readouterr().out
    assert "yield_pct" in out and "KESTREL_N3" in out
