import os
import tempfile

import pytest

from parkgrid.__main__ import available, main


def test_every_analysis_is_listed_with_its_purpose(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.strip().splitlines()
    assert len(listed) == len(available())
    assert all(len(line.split(None, 1)) == 2 for line in listed)


def test_unknown_analysis_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_analysis", "/nowhere", "/nowhere/out"])
