"""The command line lists and runs jobs."""

from eventfold.__main__ import available_jobs, main
from tests.helpers import data_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"project_posts", "search_documents", "top_active_posts", "keyed_update"} <= set(listed)
    assert set(listed) == set(available_jobs())


def test_runs_a_job(spark, capsys):
    assert main(["top_active_posts", data_dir("sf0.001"), "--show", "3"]) == 0
    assert "rank" in capsys.readouterr().out
