"""Near-duplicate vectors by an inverted multi-index, with links confirmed by exact cosine.

Two codebooks, one per half of the vectors, span a grid of cells.  Each vector
lies in one cell and visits the cells nearest to it, found in order of distance
by walking both sorted lists of centres at once.  How many it visits does not depend
on how many links a sample happens to hold: as many as it takes to find ``RECALL`` of
made-up neighbours that lie just at the threshold.  Then ``QUERIES`` vectors
are compared with all others, and the number grows until ``RECALL`` of their links are found.
The grid grows with the table, and a small table is a single cell.

Members and visitors of a cell meet in tiles of bounded size, where a matrix
product gives their cosines in double precision.  A tile sends one count per vector
and one link that ties it to its neighbours in the tile, never the pairs.  Equal
vectors are compared once, whatever their number.

The codebooks are fitted on at most ``SAMPLE`` vectors; all vectors are indexed and
visit.  Vectors that are null, empty, zero, of another length than the most
frequent one, or hold null or non-finite parts link with nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.tables import saved
from lanewise.operators.components import connected_components

MOST_CENTRES = 128
SAMPLE = 8_000
QUERIES = 1_000
RECALL = 0.999
TILE = 2048


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_codebook(half: np.ndarray, centres: int, rounds: int = 12) -> np.ndarray:
    """K-means centres of one half of the sampled vectors."""
    out = half[np.random.default_rng(0).permutation(len(half))[:centres]].copy()
    for _ in range(rounds):
        nearest = distances(half, out).argmin(1)
        for k in np.unique(nearest):
            out[k] = half[nearest == k].mean(0)
    return out


def distances(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (half**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * half @ centres.T


def nearest_cells(first: np.ndarray, second: np.ndarray, count: int) -> list[int]:
    """The ``count`` cells with the smallest sum of distances, nearest first."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    x, y = first[a].tolist(), second[b].tolist()
    out, heap, reached = [], [(x[0] + y[0], 0, 0)], {(0, 0)}
    while heap and len(out) < count:
        _, i, j = heapq.heappop(heap)
        out.append(int(a[i]) * len(second) + int(b[j]))
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(x) and j < len(y) and (i, j) not in reached:
                reached.add((i, j))
                heapq.heappush(heap, (x[i] + y[j], i, j))
    return out


def cells(vectors: np.ndarray, books: list[np.ndarray], count: int) -> list[list[int]]:
    middle = vectors.shape[1] // 2
    first, second = distances(vectors[:, :middle], books[0]), distances(vectors[:, middle:], books[1])
    return [nearest_cells(a, b, count) for a, b in zip(first, second)]


def cells_needed(vectors: np.ndarray, books: list[np.ndarray], least: float) -> int:
    """How many cells to visit so that ``RECALL`` of neighbours with a cosine of just ``least`` are found from either end.

    Each vector gets one such neighbour, turned the way in which two other vectors differ.
    """
    rng, middle = np.random.default_rng(0), vectors.shape[1] // 2
    way = vectors[rng.permutation(len(vectors))] - vectors[rng.permutation(len(vectors))] + 1e-6 * rng.standard_normal(vectors.shape)
    way -= (way * vectors).sum(1, keepdims=True) * vectors
    neighbours = least * vectors + np.sqrt(1 - least**2) * way / np.linalg.norm(way, axis=1, keepdims=True)
    ranks = []
    for a in range(0, len(vectors), 500):
        x, y = (
            (distances(v[:, :middle], books[0])[:, :, None] + distances(v[:, middle:], books[1])[:, None]).reshape(len(v), -1)
            for v in (vectors[a : a + 500], neighbours[a : a + 500])
        )
        row = np.arange(len(x))
        there, back = x[row, y.argmin(1)], y[row, x.argmin(1)]
        ranks.append(np.minimum((x < there[:, None]).sum(1), (y < back[:, None]).sum(1)))
    return int(np.quantile(np.concatenate(ranks), RECALL, method="higher")) + 1


def marked(visited: np.ndarray, n_cells: int) -> np.ndarray:
    """Whether each vector visits each cell."""
    out = np.zeros((len(visited), n_cells), bool)
    out[np.arange(len(visited))[:, None], visited] = True
    return out


def _links_found(ids: np.ndarray, queries: np.ndarray, visited: np.ndarray, n_cells: int, least: float):
    """How many links the queries have with a task's vectors, and how many of them meet in a cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, links, found = marked(visited, n_cells), 0, 0
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                other_ids, data, others_visited = (c.to_pylist() for c in batch.slice(a, 1000).columns)
                others, theirs = unit(np.frombuffer(b"".join(data), np.float32).reshape(len(data), -1)), np.array(others_visited)
                near = (queries @ others.T >= least) & (ids[:, None] != np.array(other_ids))
                links += int(near.sum())
                found += int((near & (own[:, theirs[:, 0]] | marked(theirs, n_cells)[:, visited[:, 0]].T)).sum())
        yield pa.record_batch([pa.array([links]), pa.array([found])], ["links", "found"])

    return run


def _visits(books: list[np.ndarray], count: int):
    def run(vectors: pa.Array) -> pa.Array:
        data = np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(len(vectors), -1)
        return pa.array(cells(unit(data), books, count) if len(data) else [], pa.list_(pa.int32()))

    run.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<int>")


def _as_bytes(vectors: pa.Array) -> pa.Array:
    """Float parts as bytes; null where a vector can't be compared."""
    out = []
    for x in vectors.to_pylist():
        good = bool(x) and None not in x
        data = np.array(x if good else [], np.float32)
        out.append((data + np.float32(0)).tobytes() if good and np.isfinite(data).all() and data.any() else None)
    return pa.array(out, pa.binary())


_as_bytes.__annotations__ = {"vectors": pa.Array, "return": pa.Array}


def _link(least: float, n_cells: int):
    """Counts and ties of each tile; rows are sorted by cell and tile."""

    def rows(batches):
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (cell, _, _), group in groupby(rows(batches), itemgetter(0, 1, 2)):
            sides = {True: [], False: []}
            for _, _, _, visiting, *row in group:
                sides[visiting].append(row)
            if not sides[True] or not sides[False]:
                continue
            (v_id, v_copies, v_vector, v_visited), (m_id, m_copies, m_vector, m_visited) = (zip(*sides[s]) for s in (True, False))
            v, m = (unit(np.frombuffer(b"".join(x), np.float32).reshape(len(x), -1)) for x in (v_vector, m_vector))
            v_id, m_id, v_copies, m_copies = map(np.array, (v_id, m_id, v_copies, m_copies))
            near = (v @ m.T >= least) & (v_id[:, None] != m_id)
            # A member that visits the visitor's own cell counts the link there itself.
            home = np.array([x[0] for x in v_visited])
            unseen = near & ~marked(np.array(m_visited), n_cells)[:, home].T
            low_v, low_m = v_id.copy(), m_id.copy()
            while True:
                new_v = np.minimum(low_v, np.where(near, low_m, np.iinfo(np.int64).max).min(1))
                new_m = np.minimum(low_m, np.where(near, new_v[:, None], np.iinfo(np.int64).max).min(0))
                if (new_v == low_v).all() and (new_m == low_m).all():
                    break
                low_v, low_m = new_v, new_m
            ids, low = np.concatenate([v_id, m_id]), np.concatenate([low_v, low_m])
            links = np.concatenate([near @ m_copies, v_copies @ unseen])
            kept = (links > 0) | (ids != low)
            if kept.any():
                yield pa.record_batch([pa.array(c[kept].astype(np.int64)) for c in (ids, low, links)], ["id", "low", "links"])

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id``.

    ``n_links`` counts the other rows with a cosine of ``least`` or more;
    ``component_id`` is the smallest id reachable by links.
    """
    source = vectors.select(F.col(vec_id).alias("vec_id"), F.arrow_udf(_as_bytes, "binary")(F.col(vector).cast("array<float>")).alias("data"))
    source = saved(source, "vectors")
    width = source.where("data is not null").groupBy(F.length("data").alias("width")).count().orderBy(F.desc("count"), "width").head()
    alone = source.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if width is None or width["width"] < 8:
        return alone
    good = source.where(F.length("data") == width["width"])
    # Equal vectors form one class with a number of its own, since ids may repeat or be null.
    classes = good.groupBy("data").agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest"))
    classes = saved(classes.withColumn("id", F.monotonically_increasing_id()), "classes")
    drawn = classes.select("id", "data").orderBy(F.xxhash64("data")).limit(SAMPLE).toPandas()
    sample = unit(np.frombuffer(b"".join(map(bytes, drawn["data"])), np.float32).reshape(len(drawn), -1))
    middle = sample.shape[1] // 2
    centres = min(MOST_CENTRES, max(1, round((2 * classes.count() / TILE) ** 0.5)))
    books = [fit_codebook(sample[:, :middle], centres), fit_codebook(sample[:, middle:], centres)]
    n_cells, count = len(books[0]) * len(books[1]), cells_needed(sample, books, least)
    ids, queries = drawn["id"].to_numpy()[:QUERIES], sample[:QUERIES]
    while True:
        placed = saved(classes.withColumn("visited", _visits(books, count)("data")), "cells")
        if count >= n_cells:
            break
        check = _links_found(ids, queries, np.array(cells(queries, books, count)), n_cells, least)
        seen = placed.select("id", "data", "visited").mapInArrow(check, "links bigint, found bigint")
        links, found = seen.agg(F.coalesce(F.sum("links"), F.lit(0)), F.coalesce(F.sum("found"), F.lit(0))).head()
        if found >= RECALL * links:
            break
        count = min(n_cells, 2 * count)
    members = placed.withColumn("cell", F.col("visited")[0])
    visitors = placed.withColumn("cell", F.explode("visited"))
    sizes = members.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("m_tiles")).join(
        visitors.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("v_tiles")), "cell")

    def tiles(rows: DataFrame, visiting: bool) -> DataFrame:
        """Each row in one tile of its own side, copied along the other side's."""
        own, along = ("v_tiles", "m_tiles") if visiting else ("m_tiles", "v_tiles")
        side = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        rows = rows.join(sizes, "cell").withColumn("own", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(along) - 1)))
        order: tuple[Column | str, ...] = ("own", "other") if visiting else ("other", "own")
        return rows.select("cell", *order, F.lit(visiting).alias("visiting"), "id", "copies", "data", "visited").toDF(
            "cell", "i", "j", "visiting", "id", "copies", "data", "visited")

    met = tiles(visitors, True).union(tiles(members, False)).repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")
    found = saved(met.mapInArrow(_link(least, n_cells), "id bigint, low bigint, links bigint"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("id", "low")).toDF("id", "component")
    named = classes.join(links, "id", "left").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least_id = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = named.join(least_id, "component").select("data", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component_id")
    return source.join(named, "data", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
