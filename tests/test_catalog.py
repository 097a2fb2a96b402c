import inspect

from tablesmith.__main__ import main
from tablesmith.plans import catalog


def test_every_job_takes_spark_and_folder():
    jobs = catalog()
    assert len(jobs) >= 90
    for name, fn in jobs.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "root"], name
        assert fn.__doc__, name


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "video_category_views" in out and out == sorted(out)
