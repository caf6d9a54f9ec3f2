"""Training tables as a replayed request log: create, append, read and drop, per table in order.

The log of requests (POST creates, PUT appends, GET reads, DELETE drops) is replayed as a batch
job instead of a stateful server. Existence before a request follows from two running maxima per
table: the last valid POST and the last DELETE strictly before it; the table exists when the POST
is the later one. That also names each life of a table ("generation") by the last DELETE before
it, so every request knows which generation it touches without any sequential loop. Row ids are
a running sum of appended record counts per generation. Both scans are ``prefix_scan``, so one
table with a huge share of the requests is still spread over many tasks. They carry only what a request
declares (columns, keys and number of records); the records join their request at the end, by its unique id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.running import prefix_scan

ALL_METHODS = ("POST", "PUT", "GET", "DELETE")
NO_DELETE = -1
RECORDS = "array<map<string, double>>"


class Replay:
    """The outcome of every request and the rows of every generation of every table."""

    def __init__(self, requests: DataFrame, methods: Sequence[str] = ALL_METHODS):
        columns = F.from_json(F.col("body"), "struct<columns: array<string>>")["columns"]
        records = F.from_json(F.col("body"), RECORDS)
        is_post, is_put, is_del = (F.col("method") == m for m in ("POST", "PUT", "DELETE"))
        valid_post = is_post & F.col("columns").isNotNull()
        ev = (requests.where(F.col("method").isin(*methods)).select(
                  "request_id", "method", "table_name", F.when(is_post, columns).alias("columns"),
                  F.when(is_put & records.isNotNull(), F.size(records)).cast("bigint").alias("n_records"),
                  F.when(is_put, F.array_distinct(F.flatten(F.transform(records, F.map_keys)))).alias("record_keys"))
              .withColumn("_post_id", F.when(valid_post, F.col("request_id")))
              .withColumn("_del_id", F.when(is_del, F.col("request_id"))))
        ev = prefix_scan(ev, ["table_name"], ["request_id"],
                         {"_last_post": ("max", "_post_id"), "_last_del": ("max", "_del_id")},
                         inclusive=False)
        exists = F.col("_last_post").isNotNull() & (
            F.col("_last_del").isNull() | (F.col("_last_post") > F.col("_last_del")))
        ev = (ev.withColumn("exists_before", exists)
              .withColumn("generation", F.coalesce(F.col("_last_del"), F.lit(NO_DELETE)))
              .withColumn("created", valid_post & ~F.col("exists_before")))
        self.events = ev

        self.generations = ev.where(F.col("created")).select(
            "table_name", "generation", F.col("request_id").alias("created_by"), "columns")

        puts = ev.where((F.col("method") == "PUT") & F.col("exists_before"))
        puts = puts.drop("columns").join(self.generations.drop("created_by"), ["table_name", "generation"])
        fits = F.forall("record_keys", lambda k: F.array_contains(F.col("columns"), k))
        checked = puts.withColumn("put_ok", F.col("n_records").isNotNull() & fits)
        self._put_checks = checked.select("request_id", "put_ok")
        ok_puts = checked.where(F.col("put_ok")).select("request_id", "table_name", "generation", "columns", "n_records")
        ok_puts = prefix_scan(ok_puts, ["table_name", "generation"], ["request_id"],
                              {"_ids_before": ("sum", "n_records")}, inclusive=False)
        self.appends = ok_puts.select("request_id", "table_name", "generation", "n_records")
        bodies = requests.where(is_put).select("request_id", "body")
        records = ok_puts.join(bodies, "request_id").select(
            "table_name", "generation", F.col("request_id").alias("put_id"), "_ids_before", "columns",
            F.posexplode(F.from_json("body", RECORDS)).alias("_pos", "_rec"))
        self.rows = records.select(
            "table_name", "generation", "put_id",
            (F.col("_ids_before") + F.col("_pos") + 1).alias("id"),
            F.posexplode("columns").alias("_col_pos", "column_name"), "_rec").select(
            "table_name", "generation", "put_id", "id", (F.col("_col_pos") + 1).alias("position"),
            "column_name", F.element_at(F.col("_rec"), F.col("column_name")).alias("value"))

    def outcomes(self) -> DataFrame:
        """Every request: request_id, method, table_name, ok and the reason when it failed."""
        ev = self.events.join(self._put_checks, "request_id", "left")
        m = F.col("method")
        ok = (F.when(m == "POST", F.col("columns").isNotNull())
              .when(m == "DELETE", F.col("exists_before"))
              .when(m == "GET", F.col("exists_before"))
              .when(m == "PUT", F.coalesce(F.col("put_ok"), F.lit(False))))
        reason = (F.when(ok, F.lit(None))
                  .when(m == "POST", F.lit("bad body"))
                  .when(~F.col("exists_before"), F.lit("unknown table"))
                  .otherwise(F.lit("bad records")))
        return ev.select("request_id", "method", "table_name", ok.alias("ok"),
                         F.col("created"), reason.cast("string").alias("reason"))

    def failures(self) -> DataFrame:
        return self.outcomes().where(~F.col("ok"))

    def final_generations(self) -> DataFrame:
        """The generation each table is in after the last request, for tables that exist."""
        last = self.events.groupBy("table_name").agg(
            F.max("_post_id").alias("_p"), F.max("_del_id").alias("_d"))
        alive = last.where(F.col("_p").isNotNull() & (F.col("_d").isNull() | (F.col("_p") > F.col("_d"))))
        return alive.select("table_name", F.coalesce(F.col("_d"), F.lit(NO_DELETE)).alias("generation"))

    def final_rows(self) -> DataFrame:
        """One row per final table row and declared column: table_name, id, column_name, value."""
        alive = self.final_generations()
        return self.rows.join(alive, ["table_name", "generation"]).select(
            "table_name", "id", "column_name", "value")

    def final_columns(self) -> DataFrame:
        """Declared columns of each existing table: table_name, columns."""
        return self.generations.join(self.final_generations(), ["table_name", "generation"]).select("table_name", "columns")

    def created_catalog(self) -> DataFrame:
        """One row per created table and column: table_name, position, column_name, data_type."""
        gens = self.generations
        id_col = gens.select("table_name", "generation", F.lit(0).alias("position"),
                             F.lit("id").alias("column_name"), F.lit("bigint").alias("data_type"))
        cols = gens.select("table_name", "generation", F.posexplode("columns").alias("_p", "column_name")).select(
            "table_name", "generation", (F.col("_p") + 1).alias("position"), "column_name",
            F.lit("double").alias("data_type"))
        return id_col.unionByName(cols)

    def reads(self) -> DataFrame:
        """Rows returned by each successful GET: request_id, row_no, column_name, value."""
        gets = self.events.where((F.col("method") == "GET") & F.col("exists_before")).select(
            F.col("request_id").alias("get_id"), "table_name", "generation")
        joined = gets.join(self.rows, ["table_name", "generation"], "inner").where(F.col("put_id") < F.col("get_id"))
        return joined.select(F.col("get_id").alias("request_id"), (F.col("id") - 1).alias("row_no"),
                             "column_name", "value")

    def drops(self) -> DataFrame:
        """Each DELETE: request_id, table_name, dropped and the number of rows it removed."""
        dels = self.events.where(F.col("method") == "DELETE").select(
            "request_id", "table_name", "generation", F.col("exists_before").alias("dropped"))
        sizes = self.appends.groupBy("table_name", "generation").agg(F.sum("n_records").alias("_n"))
        out = dels.join(sizes, ["table_name", "generation"], "left")
        return out.select("request_id", "table_name", "dropped",
                          F.when(F.col("dropped"), F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0))
                          .cast("bigint").alias("n_rows"))


def appended_records(replay: Replay, names: Sequence[str]) -> DataFrame:
    """Every record that was ever appended, dropped tables included: ``put_id`` and one column per name."""
    return replay.rows.groupBy("put_id", "id").agg(
        *[F.max(F.when(F.col("column_name") == n, F.col("value"))).alias(n) for n in names])


def wide_rows(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Long (table_name, id, column_name, value) rows as one column per name."""
    return rows.groupBy("table_name", "id").agg(
        *[F.max(F.when(F.col("column_name") == n, F.col("value"))).alias(n) for n in names])
