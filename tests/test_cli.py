import pytest

from starloom.__main__ import main


def test_show_prints_a_job(spark, data_dir, capsys):
    main(["--as-of", "2025-01-01", "show", "kpi_summary", f"{data_dir}/sf0.001"])
    out = capsys.readouterr().out
    assert "Total Sales" in out and "Total No. of Customers" in out


def test_unknown_job_is_rejected(spark, data_dir):
    with pytest.raises(SystemExit):
        main(["show", "no_such_job", f"{data_dir}/sf0.001"])
