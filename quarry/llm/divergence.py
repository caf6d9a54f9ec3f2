"""How far the sources of each language differ in their words.

Term frequencies are turned into whole-number shares, so every comparison is exact. Two reports come of them:
the distance between each two sources of a language, and the terms that a source uses more than its language
does. For the second, a term can only rank behind another that is more frequent in the source, rarer in the
language and earlier in the alphabet. Each task therefore keeps its *skyband*, the terms that fewer than ``top``
others beat in all three; the skybands together hold every term that can rank, whatever the exact shares are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import short_texts
from quarry.session import materialize

#: Letters and all bytes from 128 up make terms; A to Z count as small letters, and the rest parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Added to each count, and what the shares of a group come to, about.
PRIOR, SCALE = 5, 1_000_000_000
#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 150_000
#: Rows that are compared in one group, and sources in one block of the distance table.
SLICE_ROWS, BLOCK_SOURCES = 400_000, 256


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and texts of each term by language and source; an empty term stands for the group itself."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    texts: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            held = texts[lang, source]
            terms = pa.array(own.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(own), pa.string()), pa.array([source] * len(own), pa.string()), terms,
                 pa.array(own.values(), pa.int64()), pa.array([held[t] for t in own], pa.int64())],
                ["lang", "source", "term", "count", "docs"])
        counts.clear()
        texts.clear()

    kinds: set[bytes] = set()
    for batch, last in short_texts(batches, "text"):
        rows = zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist())
        for lang, source, text in rows:
            own = text.translate(TERM_BYTES).split()
            counts[lang, source].update(own)
            kinds.update(own)
            if last:
                counts[lang, source][b""] += 0
                texts[lang, source].update(kinds)
                kinds = set()
        if last and sum(map(len, counts.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def skyband(more: np.ndarray, less: np.ndarray, k: int) -> np.ndarray:
    """Places of the items that fewer than ``k`` earlier ones beat or equal in both measures."""
    kept = np.empty(0, np.int64)
    for at in range(0, len(more), 256):
        new = np.arange(at, min(at + 256, len(more)))
        # An item that k others beat is beaten by k of those kept, so the others need not be compared.
        beaten = ((more[kept, None] >= more[new]) & (less[kept, None] <= less[new])).sum(0)
        beaten += np.triu((more[new, None] >= more[new]) & (less[new, None] <= less[new]), 1).sum(0)
        kept = np.append(kept, new[beaten < k])
    return kept


def _keep_skyband(top: int):
    """Filter rows that come sorted by group and term; of an open group, only its skyband is held."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if held is not None:
                rows = pa.concat_tables([held, rows])
            if not rows.num_rows:
                continue
            group = pc.binary_join_element_wise(rows["lang"], rows["source"], "\0").combine_chunks()
            edges = [0, *(np.flatnonzero(pc.not_equal(group[1:], group[:-1]).to_numpy(zero_copy_only=False)) + 1), len(group)]
            more, less = rows["count"].to_numpy(), rows["lang_count"].to_numpy()
            parts = [rows.take(pa.array(a + skyband(more[a:b], less[a:b], top))) for a, b in pairwise(edges)]
            for part in parts[:-1]:
                yield from part.to_batches()
            held = parts[-1]
        if held is not None:
            yield from held.to_batches()
    return run


def _source_distances(key: tuple, rows: pa.Table) -> pa.Table:
    """Sums of the shares' differences between two blocks of sources, over the terms of one slice."""
    lang, left, right, part = (k.as_py() for k in key)
    source, term, share = (rows[c].combine_chunks() for c in ("source", "term", "share"))
    listed = pc.equal(term, "").to_numpy(zero_copy_only=False)
    names = source.filter(pa.array(listed))
    block = rows["block"].to_numpy()[listed]
    unseen = share.filter(pa.array(listed)).to_numpy()
    column = pc.index_in(source.filter(pa.array(~listed)), names).to_numpy(zero_copy_only=False)
    coded = term.filter(pa.array(~listed)).dictionary_encode()
    line, share = coded.indices.to_numpy(), share.filter(pa.array(~listed)).to_numpy()
    order = np.argsort(line, kind="stable")
    line, column, share = line[order], column[order], share[order]
    own, others = np.flatnonzero(block == left), np.flatnonzero(block == right)
    # Terms that occur in neither block differ like any unseen term; the first slice counts them for all.
    absent = (rows["terms"].to_numpy().max() if part == 0 else 0) - len(coded.dictionary)
    total = absent * np.abs(unseen[own, None] - unseen[others])
    height = max(1, (1 << 20) // max(1, len(names)))
    for first in range(0, len(coded.dictionary), height):
        a, b = np.searchsorted(line, [first, first + height])
        shares = np.tile(unseen, (min(height, len(coded.dictionary) - first), 1))
        shares[line[a:b] - first, column[a:b]] = share[a:b]
        for i, x in enumerate(own):
            total[i] += np.abs(shares[:, others] - shares[:, x, None]).sum(0)
    i, j = np.nonzero(own[:, None] != others)
    a, b, value = names.take(pa.array(own[i])), names.take(pa.array(others[j])), total[i, j]
    if left != right:
        a, b, value = pa.concat_arrays([a, b]), pa.concat_arrays([b, a]), np.tile(value, 2)
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": a, "item": b, "value": pa.array(value)})


def _share(count: str, total: str) -> Column:
    """A count's share as a whole number. Decimals hold the products, which may pass 64 bits."""
    wide = lambda column: f"cast({column} as decimal(20, 0))"
    return F.expr(f"if(terms = 0, 0L, 1 + ({wide(f'{count} + {PRIOR}')} * {SCALE}) div {wide(f'{total} + {PRIOR} * terms')})")


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the distance between each two sources of a language."""
    block, parts = F.pmod(F.xxhash64("source"), F.col("blocks")).alias("block"), F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)
    listed = groups.select("lang", "source", F.lit("").alias("term"), F.col("unseen").alias("share"), "terms", "blocks", block,
                           F.explode(parts).alias("slice"))
    found = shares.select("lang", "source", "term", "share", F.lit(0).cast("long").alias("terms"), "blocks", block,
                          F.pmod(F.xxhash64("term"), F.col("slices")).alias("slice"))
    # Every row meets each block of its language once.
    dealt = listed.unionAll(found).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return (dealt.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
            .groupBy("lang", "left", "right", "slice").applyInArrow(_source_distances, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every language and source that occur together.

    A language's terms are those in at least ``min_docs`` of its texts. In each source, and in the language as a
    whole, a term has a share: 1 plus the whole part of ``SCALE * (count + PRIOR) / (all counts + PRIOR * terms)``.
    Part ``pair`` lists the other sources of the language with the sum of the shares' differences; part
    ``term`` lists the ``top`` terms whose share in the source exceeds that in the language, by the difference.
    Ranks go by value from the largest, then by item in UTF-8 order.

    Null texts, languages and sources count as empty ones. A source without terms still has distances; repeated
    rows count each time. Only ``text``, ``lang`` and ``source`` are read.
    """
    source = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = materialize(source.mapInArrow(_count_terms, "lang string, source string, term string, count long, docs long")
                         .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "term-counts")
    terms = (counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"))
             .where(F.col("docs") >= min_docs).drop("docs"))
    kept = materialize(counts.where("term <> ''").drop("docs").join(terms, ["lang", "term"]), "kept-terms")
    langs = kept.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("rows"))
    sources = (counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
               .na.fill(0, ["total", "rows", "terms", "lang_total"]))
    sizes = sources.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).alias("blocks"),
                                        F.ceil((F.sum("rows") + 1) / SLICE_ROWS).alias("slices"))
    groups = materialize(sources.join(sizes, "lang").withColumn("unseen", _share("0", "total")), "sources")
    # One row for each source of a language: Spark picks the join by the written table's size.
    counted = kept.join(groups, ["lang", "source"])
    pairs = _pairs(counted.select("lang", "source", "term", _share("count", "total").alias("share"), "blocks", "slices"), groups)
    likely = (kept.select("lang", "source", "term", "count", "lang_count").sortWithinPartitions("lang", "source", "term")
              .mapInArrow(_keep_skyband(top), "lang string, source string, term string, count long, lang_count long"))
    value = _share("count", "total") - _share("lang_count", "lang_total")
    typical = likely.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), value.alias("value")).where("value > 0")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    return ranked(pairs, "pair").unionAll(ranked(typical, "term").where(F.col("rank") <= top))
