"""CSV inputs: files read by their header, and lines split into named text fields.

``csv_fields`` splits a line natively (comma separator, double-quote quoting, a doubled quote
inside quotes is one quote) and keeps empty fields as empty text, which Spark's CSV reader would
turn into nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One CSV field after its leading comma: a quoted field, or plain text up to the next comma. The
# line is matched with a comma put in front, so every field, empty ones included, starts a match.
_FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def csv_fields(text: Column | str) -> Column:
    """The CSV fields of a line as an array of text, unquoted, empty fields kept as ''.

    A line without any double quote is split on commas directly, which gives the same fields
    for a fraction of the cost; only quoted lines take the full field pattern.
    """
    c = F.col(text) if isinstance(text, str) else text
    plain = F.split(c, ",", -1)
    return F.when(F.instr(c, '"') == 0, plain).otherwise(_quoted_fields(c))


def _quoted_fields(c: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD), 1)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.substr(x, F.lit(2), F.length(x) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    return F.transform(raw, unquote)


def scan_csv_fields(df: DataFrame, names: Sequence[str], text: str = "value",
                    keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Name the fields of headerless CSV lines: field i goes to ``names[i]`` as text.

    Names beyond the line's fields are null; fields beyond the names are ignored.
    """
    fields = csv_fields(text)
    return df.select(*keep, *[F.get(fields, i).alias(n) for i, n in enumerate(names)])


def scan_csv_header(spark: SparkSession, paths: str | Sequence[str], names: Sequence[str],
                    max_fields: int | None = None, null_text: str | None = None) -> DataFrame:
    """Read CSV files together; each value goes to the column that its own file's header names.

    Files may order their columns differently. Every value is text exactly as written, line breaks within
    quotes included; an empty field, or one that a file lacks, is empty text. ``max_fields`` is the largest
    number of fields of a file, if that is more than ``names``. Fields that read ``null_text`` are null. The files' first records are found in a pass
    of their own and joined back, so no list of files is handled outside Spark.
    """
    raw = [f"_c{i}" for i in range(max_fields or len(names))]
    records = (spark.read.schema(", ".join(f"{c} STRING" for c in raw))
               .options(header="false", quote='"', escape='"', multiLine="true", lineSep="\n", recursiveFileLookup="true")
               .csv(paths)
               .select(F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at"),
                       F.array(*[F.coalesce(c, F.lit("")) for c in raw]).alias("_values")))
    headers = records.groupBy("_file").agg(F.min("_at").alias("_first"), F.min_by("_values", "_at").alias("_names"))

    def named(name: str) -> Column:
        place = F.array_position("_names", name)
        value = F.coalesce(F.get("_values", (place - 1).cast("int")), F.lit(""))
        return (value if null_text is None else F.nullif(value, F.lit(null_text))).alias(name)

    return records.join(headers, "_file").where(F.col("_at") != F.col("_first")).select(*[named(n) for n in names])
