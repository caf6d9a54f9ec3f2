"""Content hash of a line: the code-point sum of the line written as a JSON string literal.

The literal is the line between double quotes, with quote and backslash escaped by a backslash,
the two-character escapes for backspace, form feed, newline, carriage return and tab, and every
other character outside printable ASCII (space to tilde) as a backslash, ``u`` and four lower-case
hex digits (two such escapes, a UTF-16 surrogate pair, above U+FFFF). The sum is computed per code
point in the JVM, without building the literal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTE, BACKSLASH, LETTER_U = 34, 92, 117
# Characters with a two-character escape, mapped to the letter after the backslash.
SHORT_ESCAPES = {8: ord("b"), 9: ord("t"), 10: ord("n"), 12: ord("f"), 13: ord("r"),
                 QUOTE: QUOTE, BACKSLASH: BACKSLASH}


def _hex_digit_sum(u: Column) -> Column:
    """Sum of the code points of the four lower-case hex digits of a 16-bit unit."""
    total = None
    for shift in (12, 8, 4, 0):
        n = F.shiftright(u, shift).bitwiseAND(15)
        digit = n + F.lit(48) + F.when(n >= 10, F.lit(39)).otherwise(F.lit(0))
        total = digit if total is None else total + digit
    return total


def _char_cost(cp: Column) -> Column:
    """Code-point sum of one character's form inside a JSON string literal."""
    expr = None
    for c, letter in SHORT_ESCAPES.items():
        cond = cp == c
        val = F.lit(BACKSLASH + letter)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    escape = F.lit(BACKSLASH + LETTER_U)
    offset = cp - F.lit(0x10000)
    high = F.lit(0xD800) + F.shiftright(offset, 10)
    low = F.lit(0xDC00) + offset.bitwiseAND(0x3FF)
    return (expr.when((cp >= 32) & (cp <= 126), cp)
            .when(cp <= 0xFFFF, escape + _hex_digit_sum(cp))
            .otherwise(escape + _hex_digit_sum(high) + escape + _hex_digit_sum(low)))


def json_literal_codepoint_sum(text: Column | str) -> Column:
    """Sum of the code points of ``text`` written as a JSON string literal (quotes add 68)."""
    c = F.col(text) if isinstance(text, str) else text
    chars = F.regexp_extract_all(c, F.lit("(?s)."), 0)
    costs = F.transform(chars, lambda ch: _char_cost(F.ascii(ch).cast("bigint")))
    return F.aggregate(costs, F.lit(2 * QUOTE).cast("bigint"), lambda acc, x: acc + x)


def hash_split(df: DataFrame, ratios: Sequence[int] = (8, 2), text: str = "value",
               names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Add bucket (hash mod the ratio sum), part (first cumulative ratio above it) and split name."""
    if not ratios or any(r <= 0 for r in ratios):
        raise ValueError("ratios must be positive")
    total = sum(ratios)
    bucket = F.pmod(json_literal_codepoint_sum(text), F.lit(total)).cast("int")
    out = df.withColumn("bucket", bucket)
    part, split, cum = None, None, 0
    for i, r in enumerate(ratios):
        cum += r
        cond = F.col("bucket") < cum
        name = names[i] if i < len(names) else f"part{i}"
        part = F.when(cond, F.lit(i)) if part is None else part.when(cond, F.lit(i))
        split = F.when(cond, F.lit(name)) if split is None else split.when(cond, F.lit(name))
    return out.withColumn("part", part).withColumn("split", split)
