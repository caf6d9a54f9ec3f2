"""CSV field splitting against Python's csv module, on lines built for the edge cases."""

from __future__ import annotations

import csv

from quarry.sources.csv import csv_fields

# Made-up lines: empty leading and trailing fields, quoted commas, doubled quotes, spaces, Unicode.
LINES = [
    ",,13,1772850120260",
    "u1,team,5,100",
    "u1,team,5,100,",
    ',"a,b",7,8',
    '"say ""hi""",t,1,2',
    ',"",3,4',
    "  lead, trail ,+3, 9 ",
    "ünï,çødé,1,2",
    "only,three,fields",
    ",",
]


def test_fields_match_python_csv(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "id INT, value STRING")
    got = {r.id: list(r.f) for r in df.select("id", csv_fields("value").alias("f")).collect()}
    for i, line in enumerate(LINES):
        assert got[i] == next(csv.reader([line])), line
