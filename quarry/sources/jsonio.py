"""JSON records: request bodies holding arrays of flat objects, and JSON-lines output.

Spark's JSON reader rewrites numbers (0.630 becomes 0.63) and takes a bare object for a
one-element array, so bodies are decoded by a vectorized pandas UDF around Python's ``json``
module, which keeps each number's source text. The UDF only decodes one body into a list of
field tuples; exploding, numbering and everything downstream stays in Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of request bodies that a worker decodes at once; decoded, they take many times their size.
PART_CHARS = 1 << 18


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def decode_records(body: str | None, names: Sequence[str]) -> list[list[str | None]] | None:
    """The objects of a JSON array as lists of field texts in ``names`` order, or None.

    A string gives its content, a number its source text, null or a missing key None. Anything
    but a valid JSON array of objects gives None.
    """
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_float=str, parse_int=str, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(doc, list) or not all(isinstance(o, dict) for o in doc):
        return None
    out = []
    for obj in doc:
        row = []
        for n in names:
            v = obj.get(n)
            if v is None or isinstance(v, str):
                row.append(v)
            elif isinstance(v, bool):
                row.append("true" if v else "false")
            else:
                row.append(json.dumps(v, ensure_ascii=False))
        out.append(row)
    return out


def _parts(bodies: pd.Series) -> Iterator[pd.Series]:
    """``bodies`` in order, in parts of up to ``PART_CHARS`` characters besides their first body."""
    ends = bodies.map(lambda b: len(b or "")).cumsum()
    return (part for _, part in bodies.groupby(ends // PART_CHARS))


def records_column(body: Column | str, names: Sequence[str]) -> Column:
    """array<array<string>> of the body's records, null when the body is not an array of objects."""
    names = list(names)

    @F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
    def _decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for bodies in batches:
            for part in _parts(bodies):
                yield part.map(lambda b: decode_records(b, names))

    # Spark repeats a deterministic function in the filter that it puts before an explode, and would decode twice.
    return _decode.asNondeterministic()(F.col(body) if isinstance(body, str) else body)


def scan_json_records(df: DataFrame, names: Sequence[str], body: str = "body",
                      keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """One row per object of each body's JSON array: keep columns, record_no, the named fields."""
    decoded = df.select(*keep, records_column(body, names).alias("_recs"))
    exploded = decoded.select(*keep, F.posexplode("_recs").alias("record_no", "_r"))
    return exploded.select(*keep, F.col("record_no").cast("int"),
                           *[F.get(F.col("_r"), i).alias(n) for i, n in enumerate(names)])


def sink_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per row and line, every column a key, nulls written as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read JSON lines back as text plus decoded columns and the number of keys of each object."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.from_json("value", schema).alias("_j"),
                        F.size(F.json_object_keys("value")).alias("n_keys")).select("_j.*", "n_keys")
