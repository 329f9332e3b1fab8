import tempfile

from gridlight.__main__ import main
from gridlight.plans import common
from gridlight.sinks.documents import committed_versions

from .conftest import sf_dir


def test_command_line_writes_a_committed_version(spark, capsys):
    target = tempfile.mkdtemp(prefix="gridlight-cli-") + "/docs"
    main([sf_dir("sf0.001"), target, "--format", "json"])
    out = capsys.readouterr().out
    assert "documents written" in out
    assert len(committed_versions(spark, target)) == 1
    main([sf_dir("sf0.001"), target, "--formula", "apportioned", "--format", "json"])
    assert len(committed_versions(spark, target)) == 2
    assert common.open_tables(spark, sf_dir("sf0.001")).fragments().count() > 0
