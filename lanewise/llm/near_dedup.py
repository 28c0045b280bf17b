"""Near-duplicate texts by HyperMinHash registers, banded, estimated, then confirmed on whole shingle sets.

A text's set holds its distinct runs of ``width`` words, as 64-bit hashes.  A
hash's top bits choose one of 128 registers; each register keeps the smallest
rest it sees, compressed to 16 bits: the count of leading zeros and the
ten bits that follow.  Registers that stay empty borrow from others, the same
way in every text.

1. Texts with equal sets form one class, whatever their number; only classes go on.
2. Four registers in a row make a band.  Classes that agree on a band meet in a
   bucket.  Each class is first compared with its most promising bucket head.
3. Links found so far join classes into components.  Within each bucket, the
   classes outside the head's component are compared with all others that they
   are not yet joined with, in tiles of bounded size.  A tile names only the pairs that
   would join its groups, so that no large group is listed pair by pair.  Where one of them
   turns out not to link, its bucket names all pairs still apart, so no link is missed.
4. Every pair whose estimated similarity comes near the threshold, by registers and
   then by a sample of members, is confirmed on the full sets before it links.

Texts are lower-cased (A-Z).  One with fewer than ``width`` words has its whole
word sequence as single shingle; one that is null or without words has an empty set and
links with nothing.  Rows may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.tables import saved
from lanewise.llm.words import Ragged, chunks, free_name, text_bytes
from lanewise.operators.components import connected_components
from lanewise.session import use_small_batches

REGISTERS = 128
ROWS = 4
MANTISSA = 10
TILE = 2048
SAMPLE = 256
#: Published constant of the expected number of chance agreements between registers.
COLLISION = 0.169919487159739
_SIGNATURE = "struct<n_shingles: bigint, digest: binary, registers: binary, sample: binary>"


def shingles(text: bytes, width: int) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    words = text.lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(h):
        return h
    n = min(width, len(h))
    total = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        total = (total ^ h[k : len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(0xD6E8FEB86659FD93))


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty sorted set."""
    bucket = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = (hashes[first] << np.uint64(7)) | np.uint64(1)
    # A float's exponent counts the leading zeros and its mantissa holds the bits after them.
    zeros = 63 - np.frexp(rest.astype(np.float64))[1] + 1
    zeros = np.clip(zeros, 0, 62)
    after = (rest << (zeros.astype(np.uint64) + np.uint64(1))) >> np.uint64(64 - MANTISSA)
    out = np.zeros(REGISTERS, np.uint16)
    out[bucket[first]] = ((zeros + 1) << MANTISSA) | after.astype(np.int64)
    full = out > 0
    if full.all():
        return out
    filled, empty = out.copy(), np.flatnonzero(~full)
    step = 0
    while len(empty):
        step += 1
        source = (empty * 0x9E3779B1 + step * 0x85EBCA77 >> 9) % REGISTERS
        ready = full[source]
        filled[empty[ready]] = out[source[ready]]
        empty = empty[~ready]
    return filled


def level(n: np.ndarray) -> np.ndarray:
    """How often a set of size n is halved to come to SAMPLE members or so."""
    return np.ceil(np.log2(np.maximum(n, 1) / SAMPLE)).clip(0).astype(np.int64)


def sample(hashes: np.ndarray) -> np.ndarray:
    """Members whose low bits are zero, as sorted 32-bit hashes: all of a small set, the same share of any like set."""
    short = (hashes >> np.uint64(16)).astype("<u4")
    return np.unique(short[short & ((1 << int(level(len(hashes)))) - 1) == 0])


def _signed(width: int):
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for texts in chunks(column):
                for text in texts:
                    s = shingles(text, width)
                    digest = xxhash.xxh3_128_digest(s.tobytes())
                    rows.append((len(s), digest, registers(s).tobytes(), sample(s).tobytes()) if len(s) else (0, None, None, None))
            sizes, *parts = zip(*rows) if rows else ((), (), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), *(pa.array(p, pa.binary()) for p in parts)],
                ["n_shingles", "digest", "registers", "sample"],
            )

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, _SIGNATURE)


def _sets(width: int):
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            sets = [shingles(text or b"", width).tobytes() for text in column.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()), pa.array(sets, pa.binary())], ["digest", "members"]
            )

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "struct<digest: binary, members: binary>")


def promising(same: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes n and m that agree on ``same`` registers may be similar enough.

    Chance agreements are taken off first.  The estimate may fall short by four
    standard deviations; sizes alone rule out pairs for certain.
    """
    n, m = np.maximum(n, m).astype(float), np.minimum(n, m).astype(float)
    chance = COLLISION * REGISTERS / 2.0**MANTISSA * 4 * (n / m) / (1 + n / m) ** 2
    estimate = np.maximum(same - chance, 0) / REGISTERS
    t, seen = percent / 100, np.minimum(m, REGISTERS)
    return (100 * m >= percent * n) & (estimate >= t - 4 * np.sqrt(t * (1 - t) / seen) - 2 / seen)


def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
    return pa.array((left == right).sum(1), pa.int32())


def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist())
    return pa.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True)) for x, y in pairs], pa.int64())


for _f in (_agreement, _shared):
    _f.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}


def _across(percent: int, joining: bool):
    """Promising pairs across components within each tile; rows are sorted by tile.

    With ``joining``, a pair counts as linked once it is named, and a class names only
    its likest partner in each group that it isn't joined with yet.
    """
    schema = pa.schema([("bucket", pa.int64()), ("a", pa.binary()), ("b", pa.binary())])

    def rows(batches):
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, left, right = [], [], []
        for (bucket, _, _, band), group in groupby(rows(batches), itemgetter(0, 1, 2, 3)):
            _, _, _, _, outside, digest, component, size, marks, samples = zip(*group)
            outside, size = np.array(outside), np.array(size)
            marks = np.frombuffer(b"".join(marks), np.uint16).reshape(-1, REGISTERS)
            names = {c: i for i, c in enumerate(dict.fromkeys(component))}
            component = np.array([names[c] for c in component])
            members = np.flatnonzero(~outside)
            drawn = Ragged("<u4")
            drawn.extend(np.frombuffer(b"".join(samples), "<u4"), np.fromiter(map(len, samples), np.int64) // 4)
            levels = level(size)
            for i in np.flatnonzero(outside):
                others = members[component[members] != component[i]]
                if not len(others):
                    continue
                same = marks[others] == marks[i]
                good = promising(same.sum(1), np.full(len(others), size[i]), size[others], percent)
                # A pair that meets in several bands is looked at in the first.
                good &= same.reshape(len(others), -1, ROWS).all(2).argmax(1) == band
                others = others[good]
                if not len(others):
                    continue
                own, theirs = drawn.take(np.array([i])), drawn.take(others)
                row = np.repeat(np.arange(len(others)), drawn.lengths[others])
                shared = np.bincount(row, own[np.searchsorted(own, theirs).clip(max=len(own) - 1)] == theirs, len(others))
                deeper = np.maximum(levels[others], levels[i])
                low = (1 << deeper) - 1
                n = np.array([(own & m == 0).sum() for m in low]) if (levels[others] != levels[i]).any() else len(own)
                m = np.bincount(row, theirs & low[row] == 0, len(others))
                union = np.maximum(n + m - shared, 1)
                # Small sets are drawn whole; others may fall short by four standard deviations.
                slack = np.where(deeper > 0, 4 * np.sqrt(percent / 100 * (1 - percent / 100) / union), 1e-3)
                likeness = shared / union
                good = likeness >= percent / 100 - slack
                others = others[good]
                if joining and len(others):
                    others = others[np.argsort(-likeness[good], kind="stable")]
                    groups, first = np.unique(component[others], return_index=True)
                    others = others[first]
                    component[np.isin(component, groups)] = component[i]
                where += [bucket] * len(others)
                left += [digest[i]] * len(others)
                right += [digest[j] for j in others]
            if len(left) >= 50_000:
                yield pa.record_batch([pa.array(where), pa.array(left), pa.array(right)], schema=schema)
                where, left, right = [], [], []
        if left:
            yield pa.record_batch([pa.array(where), pa.array(left), pa.array(right)], schema=schema)

    return run


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, text_key, n_shingles, component_id, component``.

    Documents link if they share at least ``percent`` percent of the union of their
    shingle sets.  ``component_id`` is the smallest non-null id reachable by links.
    ``text_key`` is a 64-bit hash of the text; ``component`` names the group even if no id in it is
    set, and is null for an empty set.
    """
    use_small_batches(docs.sparkSession)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), text_bytes(text).alias("text"))
    signed = saved(source.select("doc_id", "text_key", _signed(width)("text").alias("s")).select("doc_id", "text_key", "s.*"), "signatures")
    classes = saved(
        signed.where("n_shingles > 0").groupBy("digest").agg(
            F.min("n_shingles").alias("size"), F.min("registers").alias("registers"), F.min("sample").alias("sample"),
            F.min(F.struct("doc_id", "text_key")).alias("row"), F.min("doc_id").alias("lowest"),
        ), "classes",
    )
    bands = classes.select("digest", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // ROWS - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * 2 * ROWS + 1, F.lit(2 * ROWS))),
    )).alias("band", "bucket"))
    heads = bands.groupBy("bucket").agg(F.min("digest").alias("head"), F.count("*").alias("members")).where("members > 1")
    met = saved(bands.join(heads, "bucket"), "buckets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Of pairs of classes, those similar enough by their full sets."""
        pairs = saved(pairs, "pairs")
        wanted = pairs.select("a").union(pairs.select("b")).distinct()
        rows = wanted.join(classes, wanted["a"] == classes["digest"]).select("row.doc_id", "row.text_key")
        found = source.join(rows, source["doc_id"].eqNullSafe(rows["doc_id"]) & (source["text_key"] == rows["text_key"]), "left_semi")
        sets = saved(found.select(_sets(width)("text").alias("s")).select("s.*").dropDuplicates(["digest"]), "sets")
        both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        shared = F.arrow_udf(_shared, "bigint")("x", "y")
        sizes = (F.length("x") + F.length("y")) / 8
        return both.select("a", "b", shared.alias("shared"), sizes.cast("bigint").alias("sizes")).where(
            f"100 * shared >= {percent} * (sizes - shared)").select("a", "b")

    marks = classes.select("digest", "size", "registers")
    same = F.arrow_udf(_agreement, "int")("registers", "r")
    nearest = (
        met.where("digest != head").select(F.col("digest").alias("a"), F.col("head").alias("b")).distinct()
        .join(marks, F.col("a") == marks["digest"]).drop("digest")
        .join(marks.toDF("b", "m", "r"), "b").where(f"100 * least(size, m) >= {percent} * greatest(size, m)")
        .select("a", "b", same.alias("same")).where(F.col("same") >= REGISTERS * (percent / 100 - 0.2))
        .groupBy("a").agg(F.max_by("b", F.struct("same", "b")).alias("b"))
    )
    links = saved(confirmed(nearest), "links")
    parts = saved(connected_components(links).toDF("digest", "component"), "components")

    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / TILE).cast("int")

    def across(met: DataFrame, parts: DataFrame, joining: bool) -> DataFrame:
        """Promising pairs of classes that meet in a bucket and lie in different components, with the bucket."""
        placed = met.join(parts, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
        placed = placed.join(parts.toDF("head", "main"), "head", "left")
        placed = saved(placed.withColumn("outside", F.col("component") != F.coalesce("main", "head")), "placed")
        open_ = placed.groupBy("bucket").agg(F.sum(F.col("outside").cast("long")).alias("outsiders")).where("outsiders > 0")
        rows = placed.join(open_, "bucket").join(classes.select("digest", "size", "registers", "sample"), "digest")

        def tiles(outside: bool) -> DataFrame:
            """All members, spread over one side of their bucket's tiles and copied along the other."""
            own, along = ("outsiders", "members") if outside else ("members", "outsiders")
            side = F.pmod(F.xxhash64("digest"), blocks(own)).cast("int")
            copies = F.explode(F.sequence(F.lit(0), blocks(along) - 1))
            kept = rows.where("outside") if outside else rows
            kept = kept.withColumn("side", side).withColumn("copy", copies)
            order = ("side", "copy") if outside else ("copy", "side")
            return kept.select("bucket", *order, "band", F.lit(outside).alias("outside"), "digest", "component", "size", "registers", "sample").toDF(
                "bucket", "i", "j", "band", "outside", "digest", "component", "size", "registers", "sample")

        found = (
            tiles(True).union(tiles(False)).repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "band")
            .mapInArrow(_across(percent, joining), "bucket bigint, a binary, b binary")
        )
        return found.select("bucket", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))

    bridges = saved(across(met, parts, joining=True), "bridges")
    held = saved(confirmed(bridges.select("a", "b").distinct()), "links")
    links = links.union(held)
    joined = saved(connected_components(links), "components")
    refused = bridges.join(held, ["a", "b"], "left_anti").select("bucket").distinct()
    rest = saved(across(met.join(refused, "bucket", "left_semi"), joined.toDF("digest", "component"), joining=False), "rest")
    more = saved(confirmed(rest.select("a", "b").distinct()), "links")
    if not more.isEmpty():
        joined = connected_components(links.union(more))
    named = classes.join(joined, classes["digest"] == joined["node"]).select("digest", "component", "lowest")
    least = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    labels = named.join(least, "component").select("digest", "component", "component_id")
    alone = classes.select("digest", "lowest")
    labels = alone.join(labels, "digest", "left").select(
        "digest", F.coalesce("component", "digest").alias("component"), F.coalesce("component_id", "lowest").alias("component_id"))
    return signed.join(labels, "digest", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component")


def without_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with their columns, one of each group: that with the smallest id, null ids last.

    Documents without words belong to no group and all stay.
    """
    rows = near_duplicates(docs, text, doc_id, width, percent).where("component is not null")
    rows = rows.groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("doc_id").isNull().alias("unset"), "doc_id", "text_key", "copies")
    chosen = rows.groupBy("component").agg(F.min(order).alias("row")).select("row.doc_id", "row.text_key", "row.copies")
    key, id_, copies = (free_name(docs, x) for x in ("chosen_key", "chosen_id", "chosen_copies"))
    chosen = chosen.toDF(id_, key, copies)
    found = docs.join(chosen, F.col(doc_id).eqNullSafe(F.col(id_)) & (F.xxhash64(text) == F.col(key)), "left")
    wordless = ~F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    once = found.where(wordless | (F.col(copies) == 1))
    repeated = found.where(~wordless & (F.col(copies) > 1)).dropDuplicates([id_, key])
    return once.union(repeated).select(docs.columns)
