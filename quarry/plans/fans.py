"""Supporter-record jobs over ``fan_rows``: club routing, joined name lists and JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import aggregates as agg
from quarry.session import fresh_path, materialize
from quarry.sources.csv import scan_csv_header
from quarry.sources.jsonio import read_json_lines, sink_json_records
from quarry.sources.tables import read_table
from quarry.sources.text import sink_text

FAN_COLUMNS = ["row_id", "file_name", "name", "job", "department", "club", "gender", "salary"]
#: Fields of the supporters' CSV files, in any order.
CSV_COLUMNS = [c for c in FAN_COLUMNS if c != "file_name"]


def _fans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fan_rows")


def route_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Each row labelled realmadrid or barcelona by club prefix, ignoring case; others dropped."""
    return agg.route_by_prefix(_fans(spark, root).select("row_id", "name", "club"), "club",
                               agg.CLUB_RULES).select("row_id", "name", "label")


def string_agg_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Names per club text as written, joined with ', ' in code-point order."""
    return agg.string_agg_by_key(_fans(spark, root), "club", "name")


def fans_by_club(fans: DataFrame) -> DataFrame:
    """Route rows to a club label, then join the members' names per label."""
    routed = agg.route_by_prefix(fans, "club", agg.CLUB_RULES, label="_label")
    joined = agg.string_agg_by_key(routed, "_label", "name")
    return joined.select(F.col("_label").alias("club"), "names", "n_names")


def fans_by_club_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Members' names per routed club, also written as ``club: names`` text lines."""
    return write_fans_by_club(_fans(spark, root), output)


def fans_by_club_from_files(spark: SparkSession, folder: str, output: str | None = None,
                            null_text: str | None = None) -> DataFrame:
    """``fans_by_club_job`` over the CSV files of ``folder``, each read by its own header."""
    return write_fans_by_club(scan_csv_header(spark, folder, CSV_COLUMNS, null_text=null_text), output)


def write_fans_by_club(fans: DataFrame, output: str | None = None) -> DataFrame:
    """Members' names per routed club, stored, and written to ``output`` as ``club: names`` lines."""
    spark = fans.sparkSession
    stored = materialize(fans_by_club(fans), "fans-by-club")
    line = F.concat(F.col("club"), F.lit(": "), F.col("names"))
    sink_text(stored.select(line.alias("line")), output or fresh_path(spark, "fans-by-club-out"))
    return stored


def sink_json_records_roundtrip(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write every supporter row as one JSON object per line, nulls kept, and read the lines back."""
    path = output or fresh_path(spark, "fan-records")
    fans = _fans(spark, root).select(*FAN_COLUMNS)
    sink_json_records(fans, path)
    schema = "row_id bigint, " + ", ".join(f"{c} string" for c in FAN_COLUMNS[1:])
    back = read_json_lines(spark, path, schema)
    return back.select(*FAN_COLUMNS, F.col("n_keys").cast("int"))
