"""Test the shared checkpoint directory, session defaults and the documented list of jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerkit.session import build_session, materialize, shared_folder
from tests.support import get_library_queries


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [path] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_defaults_do_not_override_explicit_settings(spark):
    assert build_session().conf.get("spark.sql.session.timeZone") == "Asia/Kolkata"


def test_documentation_lists_every_query():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        query
        for query in get_library_queries()
        if f".{query.__name__}`" not in jobs_doc
    ] == []
