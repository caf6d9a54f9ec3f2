"""Text renderings of results: ``key: n`` lines, display timestamps and model metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display form of a timestamp: seconds precision followed by a literal ".000", in UTC.
DISPLAY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss'.000'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_pair(key: Column | str, n: Column | str) -> Column:
    """``key: n`` with n in decimal."""
    return F.concat(_col(key), F.lit(": "), _col(n).cast("string"))


def format_timestamp(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.000`` in the session zone, which the jobs keep at UTC."""
    return F.date_format(_col(ts), DISPLAY_TIME_FORMAT)


def format_metric(x: Column | str) -> Column:
    """A metric to three decimals; ties are rounded to even before printing."""
    return F.format_string("%.3f", F.bround(_col(x), 3))


def format_metrics_csv(accuracy: Column | str, loss: Column | str) -> Column:
    """``accuracy, loss`` to three decimals each."""
    return F.concat(format_metric(accuracy), F.lit(", "), format_metric(loss))


def format_metrics_json(accuracy: Column | str, loss: Column | str) -> Column:
    """``{"accuracy": a, "loss": l}`` with both numbers to three decimals."""
    return F.concat(F.lit('{"accuracy": '), format_metric(accuracy),
                    F.lit(', "loss": '), format_metric(loss), F.lit("}"))
