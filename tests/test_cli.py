"""The command line lists every query with its description."""

from __future__ import annotations

import inspect

from yardline.__main__ import main
from yardline.catalog import QUERIES


def test_list_shows_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert sorted(line.split(":", 1)[0] for line in lines) == sorted(QUERIES)


def test_queries_take_spark_and_folder():
    for name, fn in QUERIES.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name
        assert (fn.__doc__ or "").strip(), name
