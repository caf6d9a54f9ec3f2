"""Catalog tables for job outputs: created once with a declared schema, then only appended to.

Declared sink types map to Spark types: STRING to string, INTEGER to bigint, FLOAT to double.
Tables are external Parquet tables at a given location, so they live on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DECLARED_TYPES = {"STRING": "STRING", "INTEGER": "BIGINT", "INT64": "BIGINT", "FLOAT": "DOUBLE",
                  "FLOAT64": "DOUBLE", "BOOLEAN": "BOOLEAN", "TIMESTAMP": "TIMESTAMP"}


def spark_schema(declared: dict[str, str]) -> str:
    """``{column: declared type}`` as a Spark DDL column list."""
    return ", ".join(f"`{c}` {DECLARED_TYPES.get(t.upper(), t)}" for c, t in declared.items())


def create_table(spark: SparkSession, name: str, columns: str, location: str) -> None:
    """Create the table if absent; an existing table is left as it is."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}) USING parquet LOCATION '{location}'")


def drop_table(spark: SparkSession, name: str) -> None:
    """Take a table out of the catalog; an unknown one raises LookupError. The files at its location stay."""
    if not spark.catalog.tableExists(name):
        raise LookupError(f"no table named {name}")
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} keeps its files in the warehouse; only tables with a location are dropped")
    spark.sql(f"DROP TABLE `{name}`")


def append_to_table(df: DataFrame, name: str) -> None:
    """Append rows by column position, in the table's declared column order."""
    table = df.sparkSession.table(f"`{name}`")
    df.select(*table.columns).write.insertInto(f"`{name}`")


def project_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Exactly the declared columns, by name and in declared order, cast to the declared types.

    Wider inputs lose their extra columns; a declared column the input lacks raises.
    """
    fields = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).fields
    missing = [f.name for f in fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the declared schema: {missing}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """The input without ``names`` (a label before scoring, an id before export)."""
    return df.drop(*names)
