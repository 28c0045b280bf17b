"""Audit of sources: how far the wording of each source is from that of the others in its language.

A term is a run of letters, where every character outside ASCII counts as one; A-Z
are lower-cased.  Each language keeps the terms that at least ``MIN_DOCS`` of its
documents use.  A group is a source within a language.  It gives each kept term a
share in parts per billion, ``p = 1 + floor(10^9 (count + 1) / (N + V))``, where N is
the group's count of kept terms and V their number.  Two shares differ by
``floor((p - q)^2 / q)``.  The audit lists, for each group,

* every other source of its language, with the differences summed over all terms;
* the terms it uses more than its language does, with the largest differences.

Terms are shuffled as 64-bit digests.  Their texts are gathered once, apart from the
counts: the least and the greatest text of a digest differ if two terms collide, and
those terms get numbers that part them.  Text is joined back only for terms
that are listed.

A null text, language or source counts as empty.  A group whose texts have no kept
term is listed too, and so is each of its pairs.  Rows may repeat; each counts as a
document.  The languages and sources themselves must be few enough for the driver,
as the audit lists every pair of sources.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.tables import saved
from lanewise.llm.words import WordTable, chunks, text_bytes

MIN_DOCS = 3
LISTED = 200
SCALE_DIGITS = 3  # groups of three decimal digits: parts per billion
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_HELD = 2_000_000
_TALLY = "array<struct<lang:int,source:int,n:bigint,docs:bigint>>"


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _count_terms(groups: dict[tuple[str, str], tuple[int, int]]):
    """A task's terms, each with its counts by language and source, from rows of (lang, source, text)."""
    numbers = {name: i for i, name in enumerate(groups)}
    langs, sources = np.array(list(groups.values()), np.int32).reshape(-1, 2).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, rows = WordTable(), [], 0

        def tallies() -> Iterator[pa.RecordBatch]:
            keys, n, docs = _summed(*map(np.concatenate, zip(*held)))
            words = pa.array(table.keys(), pa.binary())
            term, group = keys // len(groups), keys % len(groups)
            ends = np.searchsorted(term, np.arange(len(words) + 1))
            values = pa.StructArray.from_arrays(
                [pa.array(langs[group]), pa.array(sources[group]), pa.array(n), pa.array(docs)], ["lang", "source", "n", "docs"])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            whole = pa.record_batch([words.cast(pa.string()), lists], ["term", "tallies"])
            for a in range(0, len(whole), 50_000):
                yield whole.slice(a, 50_000)

        for batch in batches:
            of_row = np.array([numbers[k] for k in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())], np.int64)
            at = 0
            for texts in chunks(batch.column(2)):
                words = [table.numbers(_TERM.findall(t.lower())) for t in texts]
                table.take_new()
                doc = np.repeat(np.arange(len(texts)), [len(w) for w in words])
                keys, n = _summed(doc << 40 | np.concatenate(words), np.ones(len(doc), np.int64))
                group = of_row[at + (keys >> 40)]
                held.append(_summed((keys & (1 << 40) - 1) * len(groups) + group, n, np.ones(len(n), np.int64)))
                rows += len(held[-1][0])
                at += len(texts)
                if rows > 2 * _HELD:
                    held = [_summed(*map(np.concatenate, zip(*held)))]
                    rows = len(held[0][0])
                if table.full() or rows > _HELD and len(held) == 1:
                    yield from tallies()
                    table, held, rows = WordTable(), [], 0
        if table:
            yield from tallies()

    return run


def share(count: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 (count + 1) / (total + kinds))``, by long division, exact for totals up to 10^15."""
    rest, of, found = count + 1, total + kinds, 0
    for _ in range(SCALE_DIGITS):
        rest = rest * 1000
        found = found * 1000 + rest // of
        rest = rest % of
    return found + 1


def _matrices(batch: pa.RecordBatch, totals: dict[int, np.ndarray], cells: int = 1 << 20) -> Iterator[tuple]:
    """Blocks of a batch's kept terms in one language: their rows, and their counts by source."""
    langs = batch.column(0).to_numpy()
    lists = batch.column(1)
    parent = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    source, n = (x.to_numpy() for x in lists.flatten().flatten())
    for lang in np.unique(langs).tolist():
        rows = np.flatnonzero(langs == lang)
        width = len(totals[lang])
        for a in range(0, len(rows), max(1, cells // width)):
            block = rows[a : a + max(1, cells // width)]
            place = np.full(len(langs), -1)
            place[block] = np.arange(len(block))
            own = place[parent] >= 0
            counts = np.zeros((len(block), width), np.int64)
            counts[place[parent[own]], source[own]] = n[own]
            yield lang, block, counts


def _pair_sums(totals: dict[int, np.ndarray], kinds: dict[int, int]):
    """Summed differences of each two sources of a language over a task's terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for lang, _, counts in _matrices(batch, totals):
                p = share(counts, totals[lang], kinds[lang])
                sums = found.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
                for k in range(p.shape[1]):
                    sums[k] += ((p[:, k : k + 1] - p) ** 2 // p).sum(0)
        for lang, sums in found.items():
            source, other = np.indices(sums.shape).reshape(2, -1)
            yield pa.record_batch([pa.array(np.full(len(source), lang, np.int32)), pa.array(source.astype(np.int32)),
                                   pa.array(other.astype(np.int32)), pa.array(sums.ravel())], ["lang", "source", "other", "value"])

    return run


def _term_differences(totals: dict[int, np.ndarray], kinds: dict[int, int]):
    """Difference of each source from its language for the terms it uses more, from rows of (lang, tallies, digest, part)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows, counts in _matrices(batch, totals):
                p = share(counts, totals[lang], kinds[lang])
                q = share(counts.sum(1), totals[lang].sum(), kinds[lang])[:, None]
                term, source = np.nonzero((counts > 0) & (p > q))
                value = ((p - q) ** 2 // q)[term, source]
                at = pa.array(rows[term])
                yield pa.record_batch([pa.array(np.full(len(at), lang, np.int32)), pa.array(source.astype(np.int32)),
                                       batch.column(2).take(at), batch.column(3).take(at), pa.array(value)],
                                      ["lang", "source", "digest", "part", "value"])

    return run


def _term_texts(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The text of each (digest, part), and those digests that several terms share."""
    distinct = terms.select("digest", "term").repartition("digest").groupBy("digest", "term").agg(F.lit(0).alias("part"))
    ends = distinct.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last"))
    ends = saved(ends, "term-texts")
    shared = ends.where("term < last").select("digest")
    order = Window.partitionBy("digest").orderBy("term")
    parted = distinct.join(shared, "digest").withColumn("part", F.row_number().over(order)).select("digest", "part", "term")
    alone = ends.where("term = last").select("digest", F.lit(0).alias("part"), "term")
    return alone, parted


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = MIN_DOCS,
               listed: int = LISTED, digest_bits: int = 64) -> DataFrame:
    """``lang, source, part, item, value, rank``: part ``pair`` has the other sources, part ``term`` the first ``listed`` terms."""
    spark = docs.sparkSession
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))),
                        text_bytes(text).alias("text"))
    names = sorted(map(tuple, named.select("lang", "source").distinct().collect()))
    langs = {name: i for i, name in enumerate(dict.fromkeys(n for n, _ in names))}
    groups, width = {}, dict.fromkeys(langs.values(), 0)
    for name in names:
        k = langs[name[0]]
        groups[name] = (k, width[k])
        width[k] += 1
    terms = named.mapInArrow(_count_terms(groups), f"term string, tallies {_TALLY}")
    digest = F.shiftright(F.xxhash64("term"), 64 - digest_bits) if digest_bits < 64 else F.xxhash64("term")
    terms = saved(terms.withColumn("digest", digest), "terms")

    alone, parted = _term_texts(terms)
    part = F.lit(0)
    if not parted.isEmpty():
        parted = saved(parted, "parted-terms")
        terms = terms.join(parted, ["digest", "term"], "left")
        part = F.coalesce("part", F.lit(0))
    tallies = terms.select("digest", part.alias("part"), F.inline("tallies")).repartition("digest")
    tallies = tallies.groupBy("digest", "part", "lang", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = tallies.groupBy("lang", "digest", "part").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("tallies"))
    kept = saved(kept.where(F.col("docs") >= min_docs).select("lang", "tallies", "digest", "part"), "kept-terms")

    totals = {k: np.zeros(n, np.int64) for k, n in width.items()}
    for row in kept.select("lang", F.inline("tallies")).groupBy("lang", "source").agg(F.sum("n").alias("n")).collect():
        totals[row.lang][row.source] = row.n
    kinds = {row.lang: row["count"] for row in kept.groupBy("lang").count().collect()}

    table = spark.createDataFrame([(*name, *numbers) for name, numbers in groups.items()],
                                  "lang string, source string, lang_no int, source_no int") if groups else None
    if table is None:
        return spark.createDataFrame([], "lang string, source string, part string, item string, value bigint, rank int")
    sums = kept.mapInArrow(_pair_sums(totals, kinds), "lang int, source int, other int, value bigint")
    sums = sums.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    others = table.select(F.col("lang").alias("lang_"), F.col("source").alias("item"), F.col("source_no").alias("other_no"))
    pairs = table.join(others, (F.col("lang") == F.col("lang_")) & (F.col("source_no") != F.col("other_no")))
    sums = sums.toDF("sum_lang", "sum_source", "sum_other", "value")
    pairs = pairs.join(sums, (F.col("lang_no") == F.col("sum_lang")) & (F.col("source_no") == F.col("sum_source"))
                       & (F.col("other_no") == F.col("sum_other")), "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    found = kept.mapInArrow(_term_differences(totals, kinds), "lang int, source int, digest bigint, part int, value bigint")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    first = found.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= listed).drop("place")
    texts = alone.unionByName(parted.select("digest", "part", "term"))
    first = first.join(texts, ["digest", "part"]).toDF("digest", "part_", "lang_no", "source_no", "value", "item")
    terms_ = first.join(F.broadcast(table), ["lang_no", "source_no"]).select("lang", "source", F.lit("term").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [df.withColumn("rank", F.row_number().over(order)) for df in (pairs, terms_)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= listed))
