"""Search for benchmark passages in documents by spaced-seed hashing.

A seed is a hash of some words of a short run; the mask says which words count. A passage in which a few
words were replaced still shares the seeds whose masks skip them. Every run of every document is looked up
among the benchmark's seeds, and around each hit the aligned words are compared one by one. All of it is
DataFrame functions: the look-ups are broadcast joins, so documents are neither shuffled nor copied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.names import unused
from quarry.llm.repeats import text_key
from quarry.session import materialize

#: Words of a run that count. However the words that may differ lie in a passage of ``LONG`` words or more, one
#: of these masks fits between them somewhere.
MASKS = ("11111", "111011", "11010011")
LONG = 8
#: The same for shorter passages, by their number of words. Up to four words must all be equal.
SHORT_MASKS = {1: ("1",), 2: ("11",), 3: ("111",), 4: ("1111",), 5: ("1111", "10111", "11011", "11101"),
               6: ("1111", "110011"), 7: ("1111", "1110111")}
#: Scripts written without spaces, from Thai to the rare Han characters: each character counts as a word.
UNSPACED = (r"[\u0E00-\x{3FFFF}&&[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u1950-\u19FF\u1A20-\u1AAF\u1B00-\u1B7F\u3005-\u312F"
            r"\u31A0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uA980-\uA9FF\uAA60-\uAADF\uF900-\uFAFF\uFF66-\uFF9F\x{1B000}-\x{1B16F}"
            r"\x{20000}-\x{3FFFF}]]")
#: Words compared around a hit, or all of a shorter passage, and the share of them that must be equal.
WINDOW, MIN_EQUAL = 15, 0.8
#: Words that a passage needs before a document is dropped for it.
MIN_WORDS = 13
#: Benchmark words that are searched for at once; this bounds what is broadcast. More are taken in turns.
BLOCK_WORDS = 250_000
#: Characters of a text that are split into words at once.
PIECE_CHARS = 1 << 16


def _words(text: str) -> Column:
    """Hashes of a text's words in lower case: runs of letters and digits, or single characters of ``UNSPACED``."""
    spaced = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), f"({UNSPACED})", " $1 ")
    # Only the hashes of a long text are held at once, its words a piece at a time. A piece ends where a word ends.
    pieces = F.regexp_extract_all(spaced, F.lit(rf"(?s).{{1,{PIECE_CHARS}}}+[\p{{L}}\p{{N}}]*+"), 0)
    return F.flatten(F.transform(pieces, lambda piece: F.transform(
        F.filter(F.split(piece, r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))))


def _masks(length: int) -> tuple[str, ...]:
    """The masks that find a passage of so many words."""
    return MASKS if length >= LONG else SHORT_MASKS.get(length, ())


def _seeds(texts: DataFrame, words: str, at: str, lengths: dict[str, list[int]], passages: bool = False) -> DataFrame:
    """``texts`` with a row for each seed of its ``words``: the seed and ``at``, the place of its first word.

    ``lengths`` has, for each mask, the passage lengths that need it, ``LONG`` for all from there on; of
    ``passages``, only those get its seeds. A seed is null where its mask does not fit.
    """
    size = F.size(words)

    def seed(mask: str) -> Column:
        fits = F.col(at) + len(mask) <= size
        if passages:
            fits &= F.least(size, F.lit(LONG)).isin(lengths[mask])
        kept = [F.get(F.col(words), F.col(at) + i) for i, bit in enumerate(mask) if bit == "1"]
        return F.when(fits, F.xxhash64(F.lit(int(mask, 2)), *kept))

    # The outer form keeps Spark from hashing the words once more to test for empty arrays.
    placed = texts.select("*", F.posexplode_outer(words).alias(at, "word")).drop("word")
    return placed.select("*", F.explode(F.array(*map(seed, lengths)).cast("array<bigint>")).alias("seed"))


def _before() -> Column:
    """Place of the seed's first word in ``near``."""
    return F.least(F.col("at"), F.lit(WINDOW - 1))


def _near(words: str) -> Column:
    """The words around a seed that a window with its first word can hold."""
    return F.slice(words, F.col("at") - _before() + 1, _before() + WINDOW)


def _overlap() -> Column:
    """Most equal words, as a share, among the windows of the passage that hold the seed's first word."""
    width = F.least(F.lit(WINDOW), F.size("test_words"))
    low = F.greatest(F.lit(0), F.col("test_at") + 1 - width)
    high = F.least(F.col("test_at"), F.size("test_words") - width)
    shift = _before() - F.col("test_at")
    equal = F.transform(F.sequence(low, high + width - 1),
                        lambda i: F.when((i + shift >= 0) & (F.get("near", i + shift) == F.get("test_words", i)), 1).otherwise(0))
    sums = F.transform(F.sequence(F.lit(1), high - low + 1),
                       lambda s: F.aggregate(F.slice(equal, s, width), F.lit(0), lambda a, b: a + b))
    return F.array_max(sums) / width


def overlaps(docs: DataFrame, tests: DataFrame, doc_id: str = "doc_id", test_id: str = "item_id") -> DataFrame:
    """``(doc_id, test_id, first_word, overlap)`` for each document and passage that overlap.

    They overlap if, at some alignment, ``MIN_EQUAL`` of ``WINDOW`` consecutive words are equal, or of all
    words of a shorter passage; a passage of one word thus overlaps every document with that word.
    ``first_word``: the passage's first place, counted in the document's words, negative if the passage began
    before it. Null texts and those without words overlap nothing. Repeated rows give one result row. Both
    texts are in ``text``; other columns are not read.
    """
    tests = tests.select(F.col(test_id).alias("test_id"), _words("text").alias("test_words")).distinct()
    size = F.size("test_words")
    total, sizes = tests.agg(F.coalesce(F.sum(size), F.lit(0)), F.collect_set(F.least(size, F.lit(LONG)))).first()
    blocks = -(-total // BLOCK_WORDS) or 1
    lengths = {mask: [n for n in sizes if mask in _masks(n)] for n in sorted(sizes) for mask in _masks(n)}
    hashed = docs.select(F.col(doc_id).alias("doc_id"), _words("text").alias("words"))
    sought = _seeds(hashed, "words", "at", lengths)

    def search(block: int) -> DataFrame:
        own = tests.where(F.pmod(F.xxhash64("test_words"), F.lit(blocks)) == block)
        seeds = (_seeds(own, "test_words", "test_at", lengths, passages=True).where("seed is not null")
                 .select("seed", F.xxhash64("test_id", "test_words").alias("passage"), "test_at"))
        passages = own.select(F.xxhash64("test_id", "test_words").alias("passage"), "test_id", "test_words")
        # A hit takes along the words around it, not the whole text: a long text can have very many hits.
        hits = (sought.join(F.broadcast(seeds), "seed").select("doc_id", "at", _near("words").alias("near"), "passage", "test_at")
                .join(F.broadcast(passages), "passage"))
        return (hits.select("doc_id", "test_id", (F.col("at") - F.col("test_at")).alias("first_word"), _overlap().alias("overlap"))
                .where(F.col("overlap") >= MIN_EQUAL))

    found = reduce(DataFrame.unionAll, map(search, range(blocks)))
    best = F.max(F.struct("overlap", -F.col("first_word"))).alias("best")
    return found.groupBy("doc_id", "test_id").agg(best).select(
        F.col("doc_id").alias(doc_id), F.col("test_id").alias(test_id), (-F.col("best.col2")).alias("first_word"), "best.overlap")


def drop_contaminated(docs: DataFrame, tests: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the rows whose text overlaps a passage of ``tests``, whatever their ids.

    Passages under ``min_words`` words don't count: answers such as "yes" or "Paris" are in many clean texts.
    """
    key = unused(docs, "text_key")
    keyed = docs.withColumn(key, text_key("text"))
    long = tests.where(F.size(_words("text")) >= min_words)
    # Written first, so that Spark knows how few keys there are and need not shuffle the texts to drop them.
    found = materialize(overlaps(keyed, long, doc_id=key).select(key).distinct(), "contaminated")
    return keyed.join(found, key, "left_anti").select(docs.columns)
