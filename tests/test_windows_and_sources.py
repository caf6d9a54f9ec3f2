"""Window result shaping and CSV files read by their header, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from quarry.session import fresh_path
from quarry.sources.catalog import create_table, drop_table
from quarry.sources.csv import scan_csv_header


def test_each_csv_file_is_read_by_its_own_header(spark):
    folder = fresh_path(spark, "csv-header")
    # Made-up supporter files: other column orders, a quoted comma, quote and line break, a missing column.
    files = ['name,club\nAna, Real Madrid\n"Bo ""B"" Li","Barça, FC"\nname,club\n',
             'club,name\n"two\nlines",Cy\n,\n', "name\nDi\n"]
    for n, text in enumerate(files):
        spark.createDataFrame([(text.removesuffix("\n"),)], "value STRING").coalesce(1).write.text(f"{folder}/{n}")
    got = sorted(tuple(r) for r in scan_csv_header(spark, folder, ["name", "club"]).collect())
    assert got == sorted([("Ana", " Real Madrid"), ('Bo "B" Li', "Barça, FC"), ("name", "club"), ("Cy", "two\nlines"),
                          ("", ""), ("Di", "")])


def test_dropping_an_unknown_table_is_an_error(spark):
    name = "dropped_" + fresh_path(spark, "t").rsplit("-", 1)[-1]
    create_table(spark, name, "x DOUBLE", fresh_path(spark, "dropped"))
    drop_table(spark, name)
    assert not spark.catalog.tableExists(name)
    with pytest.raises(LookupError):
        drop_table(spark, name)
