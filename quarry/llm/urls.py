"""URL filtering by rules, and by two character language models where no rule fits.

One variable-order Markov model is fitted to the URLs that rules allow and one to those that they block.
An undecided URL goes by the difference of its log-likelihoods per character. Characters are mapped to a
small alphabet, so the model has a bounded number of rows and can be broadcast. All of it is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.names import unused
from quarry.session import checkpoint_root

#: Characters that the models tell apart; all others count as one.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789./-_?=&#%:"
OTHER, START, END = "*", "^", "$"
SYMBOLS = len(ALPHABET) + 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Lower-case host, and path without query; both empty for a null or an URL without ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: dict[str, str], host: str, path: str) -> Column:
    """The longest of the rules ``host/path`` that covers the URL, or null; meant for some dozens of rules."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((F.col(host) == domain) | F.col(host).endswith(f".{domain}")) & F.col(path).startswith(slash + start)

    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None).cast("string"))


def _trigrams(url: str) -> Column:
    """Each character with the two before it, after the scheme; the end counts as a character."""
    text = F.lower(F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://", ""))
    plain = F.regexp_replace(text, f"[^{ALPHABET.replace('-', '')}-]", OTHER)
    padded = F.concat(F.lit(START * 2), plain, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(plain) + 1), lambda i: F.substr(padded, i, F.lit(3)))


def _log_odds(grams: DataFrame) -> DataFrame:
    """``(gram, odds)``: log of a character's probability after the two before it, allowed minus blocked.

    Each order is smoothed with the next lower one in proportion to how many different characters follow
    the context (Witten and Bell, 1991), so rarely seen contexts lean on shorter ones.
    """
    sides = ("allow", "block")
    three = grams.select("gram", *sides, F.substring("gram", 1, 2).alias("ab"), F.substring("gram", 2, 1).alias("b"),
                         F.substring("gram", 2, 2).alias("bc"), F.substring("gram", 3, 1).alias("c"))
    sums = lambda rows, key, suffix: rows.groupBy(key).agg(
        *(F.sum(s).alias(f"{s}_{suffix}") for s in sides), *(F.sum((F.col(s) > 0).cast("long")).alias(f"{s}_{suffix}_kinds") for s in sides))
    two = three.groupBy("b", "bc").agg(*(F.sum(s).alias(s) for s in sides))
    total = grams.agg(*(F.sum(s).alias(s) for s in sides)).first()
    joined = (three.join(sums(three, "ab", "ab"), "ab").join(sums(three, "bc", "bc"), "bc")
              .join(sums(two, "b", "b"), "b").join(sums(three, "c", "c"), "c"))

    def log_probability(s: str) -> Column:
        one = (F.col(f"{s}_c") + 1) / (F.lit(total[s] or 0) + SYMBOLS)
        mixed = lambda count, context, lower: F.when(F.col(context) > 0, (F.col(count) + F.col(f"{context}_kinds") * lower)
                                                     / (F.col(context) + F.col(f"{context}_kinds"))).otherwise(lower)
        return F.log(mixed(s, f"{s}_ab", mixed(f"{s}_bc", f"{s}_b", one)))

    return joined.select("gram", (log_probability("allow") - log_probability("block")).alias("odds"))


def judge(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, score``; columns of these names are replaced.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Where none fits, ``rule`` is null and the models
    decide: allow if ``score``, the mean log-odds per character, reaches the point between the means of the
    allowed and the blocked URLs that lies as many standard deviations from either. If no URL is allowed, or
    none blocked, by rule, there is nothing to compare, and undecided URLs are allowed. Null and empty URLs
    are scored by their end alone.
    """
    checkpoint_root(pages.sparkSession)
    host, path = host_and_path(url)
    text, key = F.coalesce(F.col(url), F.lit("")), unused(pages, "url_key")
    judged = (pages.withColumns({"host": host, "path": path}).withColumn("rule", fitting_rule(rules, "host", "path"))
              .withColumn(key, text))
    allowed = [r for r, verdict in rules.items() if verdict == "allow"]
    by_rule = F.when(F.col("rule").isNotNull(), F.when(F.col("rule").isin(allowed), "allow").otherwise("block"))
    urls = judged.groupBy(key).agg(F.first(by_rule).alias("side"), F.count("*").alias("rows"))
    grams = urls.select(key, "side", "rows", F.explode_outer(_trigrams(key)).alias("gram"))
    counts = grams.groupBy("gram").agg(*(F.sum(F.when(F.col("side") == s, F.col("rows")).otherwise(0)).alias(s) for s in ("allow", "block")))
    # At most SYMBOLS ** 3 rows of two fields, whatever the number of URLs.
    odds = F.broadcast(_log_odds(counts.checkpoint()))
    scores = grams.join(odds, "gram").groupBy(key).agg(F.avg("odds").alias("score"), F.first("side").alias("side")).checkpoint()
    spread = {r["side"]: r for r in scores.where("side is not null").groupBy("side").agg(
        F.avg("score").alias("mean"), F.coalesce(F.stddev_pop("score"), F.lit(0.0)).alias("deviation")).collect()}
    limit = float("-inf")
    if len(spread) == 2:
        a, b = spread["allow"], spread["block"]
        weight = a["deviation"] + b["deviation"]
        limit = (a["mean"] * b["deviation"] + b["mean"] * a["deviation"]) / weight if weight else (a["mean"] + b["mean"]) / 2
    by_score = F.when(F.col("score") >= limit, "allow").otherwise("block")
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")]
    return (judged.drop("score", "verdict").join(scores.select(key, "score"), key)
            .select(*names, "host", "path", "rule", F.coalesce(by_rule, by_score).alias("verdict"), "score"))
