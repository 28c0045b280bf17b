"""Toxicity scores by weak supervision: many weak voters, a label model, a linear classifier.

1. Signs are whole words and word beginnings that are far more frequent in texts
   marked toxic than in others.  They are counted over at most ``LABELLED`` labelled
   texts, drawn by a hash of their ids, so learning costs no more on a larger table.
2. Voters are groups of signs: lexicons of words, patterns of word beginnings, and
   one for several signs at once.  Each votes toxic or abstains.
3. A generative label model estimates, from how the votes of all texts agree,
   how often each voter is right in either class, and which voters depend on
   each other: in each class, votes follow a tree of the strongest dependences, so
   that voters which repeat one another don't count twice.  Known labels are
   kept where given.  It works on counts of vote patterns, at most 2**12 times 3 rows.
4. A logistic model over the signs is trained on the label model's posteriors, on
   at most ``SAMPLE`` texts, and scores every text.

A null or empty text has no signs and gets the score of such texts.  Without any
toxic label there are no signs, and all texts get the same low score.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.tables import saved
from lanewise.llm.words import WordValues, chunks, per_worker, sums, text_bytes

SIGNS = 600
STEMS = (4, 5)
LEXICONS = 9
#: Words whose signs a task remembers.
KNOWN_WORDS = 200_000
VOTERS = LEXICONS + len(STEMS) + 1
LEAST_TEXTS = 3
LEAST_RATIO = 20.0
LABELLED = 20_000
SAMPLE = 20_000
#: Nats of mutual information within a class from which two voters count as dependent.
DEPENDENT = 0.02
_EDGE = re.compile(rb"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$")


def signs_of(word: bytes) -> set[bytes]:
    """A word without punctuation around it, and its beginnings, marked by ``*``."""
    word = _EDGE.sub(b"", word)
    text = word.decode("utf-8", "replace")
    return {word, *(text[:n].encode() + b"*" * (n - min(STEMS) + 1) for n in STEMS if len(text) > n)} - {b""}


def _count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each sign, toxic and others, within a task's rows of (toxic, text)."""
    counts = Counter(), Counter()
    signs = lru_cache(KNOWN_WORDS)(signs_of)
    for batch in batches:
        labels, at = batch.column(0).to_pylist(), 0
        for texts in chunks(batch.column(1)):
            for toxic, text in zip(labels[at:], texts):
                counts[toxic].update(set().union(*map(signs, set(text.lower().split()))))
            at += len(texts)
    names = list(counts[0].keys() | counts[1].keys())
    for a in range(0, len(names), 50_000):
        part = names[a : a + 50_000]
        yield pa.record_batch([pa.array(part, pa.binary()), *(pa.array([c[n] for n in part], pa.int64()) for c in counts)],
                              ["sign", "clean", "toxic"])


def find_signs(docs: DataFrame, labels: DataFrame, text: str = "text") -> list[bytes]:
    """The ``SIGNS`` signs that speak most clearly for toxic texts; at most as many reach the driver.

    ``labels`` has a ``label`` for each ``doc_id``.  The few that are drawn travel to the texts, which stay where they are.
    """
    drawn = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    rows = docs.join(drawn, "doc_id").select("label", text_bytes(text).alias("text")).dropna()
    total = rows.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("t"), F.count("*").alias("n")).head()
    if not total["t"]:
        return []
    share = (total["n"] - total["t"] + 1) / total["t"]
    counts = rows.mapInArrow(_count_signs, "sign binary, clean bigint, toxic bigint")
    counts = counts.groupBy("sign").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = counts.where(F.col("toxic") >= LEAST_TEXTS).withColumn("ratio", F.col("toxic") * share / (F.col("clean") + 0.5))
    best = found.where(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc(F.col("toxic") * F.log("ratio")), "sign").limit(SIGNS)
    return [bytes(row["sign"]) for row in best.select("sign").collect()]


def voter_of(signs: list[bytes]) -> np.ndarray:
    """Each sign's voter: whole words are dealt out over the lexicons, beginnings go by length."""
    words = np.cumsum([not s.endswith(b"*") for s in signs]) if signs else np.zeros(0, int)
    return np.array([LEXICONS + len(s) - len(s.rstrip(b"*")) - 1 if s.endswith(b"*") else w % LEXICONS for s, w in zip(signs, words)], int)


def _present(signs: list[bytes]):
    """The numbers of the signs that a text holds."""
    key = uuid.uuid4().hex
    number = {s: i for i, s in enumerate(signs)}

    def find(words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        found = [[number[s] for s in signs_of(w) if s in number] for w in words]
        return [(np.array([i for x in found for i in x], np.int32), np.fromiter(map(len, found), np.int64, len(found)))]

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = per_worker("signs", key, lambda: WordValues(find, [np.int32]))
        for column in columns:
            for texts in chunks(column):
                words, lengths = known.numbers([t.lower().split() for t in texts])
                held = known.values[0]
                row = np.repeat(np.arange(len(texts)), sums(held.lengths[words], lengths))
                pairs = np.unique(row * (len(signs) + 1) + held.take(words))
                ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * (len(signs) + 1))
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((pairs % (len(signs) + 1)).astype(np.int32)))

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<int>")


def label_model(votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 40) -> dict[str, np.ndarray]:
    """Posterior of each vote pattern, and what the model learned about the voters.

    ``votes[p, v]`` is 0 or 1, ``labels[p]`` is 0, 1 or -1 for unknown, ``counts[p]`` weighs the pattern.
    """
    n, v = votes.shape
    truth = np.where(labels >= 0, labels, np.array([0.01, 0.5, 0.95])[votes.sum(1).clip(max=2)])
    both = np.stack([1 - votes, votes], axis=2).reshape(n, 2 * v).astype(float)
    for turn in range(rounds):
        fit = np.zeros((n, 2))
        accuracy, parents = np.zeros((2, v)), np.zeros((2, v), int)
        for c, weight in enumerate((counts * (1 - truth), counts * truth)):
            joint = ((both * weight[:, None]).T @ both).reshape(v, 2, v, 2).transpose(0, 2, 1, 3) + 0.1
            joint /= joint.sum((2, 3), keepdims=True)
            single = joint[0].sum(1) if v else joint
            outer = single[:, None, :, None] * single[None, :, None, :]
            strength = (joint * np.log(joint / outer)).sum((2, 3))
            # Voters count as independent until the classes have formed, and where they nearly are.
            strength = np.where(strength > (DEPENDENT if 2 * turn > rounds else np.inf), strength, 0.0)
            # Prim's tree of the strongest dependences, from the first voter.
            parent, reach, open_ = np.zeros(v, int), strength[0].copy(), set(range(1, v))
            while open_:
                k = max(open_, key=lambda x: reach[x])
                open_.remove(k)
                closer = strength[k] > reach
                closer[[x for x in range(v) if x not in open_]] = False
                parent[closer], reach[closer] = k, strength[k][closer]
            fit[:, c] = np.log(weight.sum() + 1) + np.log(single[0][votes[:, 0]])
            for k in range(1, v):
                pair = joint[parent[k], k] if strength[parent[k], k] else outer[parent[k], k]
                fit[:, c] += np.log((pair / pair.sum(1, keepdims=True))[votes[:, parent[k]], votes[:, k]])
            accuracy[c], parents[c] = single[:, c], parent
        posterior = 1 / (1 + np.exp(np.clip(fit[:, 0] - fit[:, 1], -50, 50)))
        truth = np.where(labels >= 0, labels, posterior)
    return {"posterior": posterior, "accuracy": accuracy, "parent": parents}


def _fit_linear(rows: list[list[int]], truth: np.ndarray, size: int, steps: int = 400) -> np.ndarray:
    """Weights of a logistic model over present signs; the last is the constant."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    sign = np.fromiter((i for r in rows for i in r), np.int64, len(row))
    weights, speed = np.zeros(size + 1), np.zeros(size + 1)
    balance = np.where(truth > 0.5, len(truth) / max(2 * truth.sum(), 1), 1.0)
    for _ in range(steps):
        score = np.bincount(row, weights[sign], len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - truth) * balance
        slope = np.append(np.bincount(sign, error[row], size), error.sum()) / len(rows) + 1e-5 * weights
        speed = 0.9 * speed - 5.0 * slope
        weights += speed
    return weights


def toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic") -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; ``labels`` holds ``doc_id`` and label of the rows to learn from.

    A row whose label is neither 0 nor 1 teaches nothing; one that is marked twice is toxic if either mark says so.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("label")).where("label in (0, 1)")
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signs = find_signs(texts, known)
    present = saved(texts.select("doc_id", _present(signs)(text_bytes("text")).alias("signs")), "signs")
    if not signs:
        return present.select("doc_id", F.lit(0.01).alias("score"))
    voters = F.lit([1 << int(v) for v in voter_of(signs)])
    votes = F.aggregate("signs", F.lit(0), lambda m, s: m.bitwiseOR(voters[s])).bitwiseOR(F.when(F.size("signs") >= 4, 1 << VOTERS - 1).otherwise(0))
    marked = present.withColumn("votes", votes).join(known, "doc_id", "left").withColumn("label", F.coalesce("label", F.lit(-1)))
    patterns = marked.groupBy("votes", "label").agg(F.count("*").alias("n")).orderBy("votes", "label").toPandas()
    bits = patterns["votes"].to_numpy()[:, None] >> np.arange(VOTERS) & 1
    learned = label_model(bits, patterns["label"].to_numpy(), patterns["n"].to_numpy())
    posterior = dict(zip(patterns["votes"].tolist(), learned["posterior"].tolist()))
    drawn = marked.select("signs", "votes", F.xxhash64("doc_id", "signs").alias("draw")).orderBy("draw").limit(SAMPLE).toPandas()
    truth = drawn["votes"].map(posterior).to_numpy(float)
    weights = _fit_linear([list(x) for x in drawn["signs"]], truth, len(signs))
    weight = F.lit([float(w) for w in weights])
    total = F.aggregate("signs", F.lit(float(weights[-1])), lambda t, s: t + weight[s])
    return present.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
