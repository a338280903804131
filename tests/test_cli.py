import pytest

from tracelens.__main__ import ANALYSES, STREAMS, WRITERS, main


def test_list_names_everything(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted([*ANALYSES, *WRITERS, *STREAMS])


def test_unknown_analysis_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_analysis", "/nowhere", "/nowhere/out"])
