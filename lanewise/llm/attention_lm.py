"""Language-model scores from causal self-attention over subword ids, joined with the corpus' word counts.

The attention model reads a text as subword ids.  Each position attends to
itself and the ``CONTEXT`` - 1 before it; what it gathers, added to what its own
id says, weighs ``STATES`` distributions over the next id.  Texts are cut
into windows that overlap by the context, so each id is scored once, with its
full context, and many windows run as one masked batch.

A word's probability is the mean of two.  One is its smoothed share among all words
of the training texts.  The other is the product of its ids' probabilities, divided by
the chance that a word begins there at all, and multiplied by the chance that another
word, or the end, follows: so a word doesn't take the probability of longer ones that
begin alike, and all words together have at most 1.

Both learn from all training texts.  The attention model starts from tables fitted on
at most ``START_BYTES`` of distinct texts, so that every task means the same by a state.
Each task then takes gradient steps over all its texts and counts how often each state is
expected to emit each id.  Counts are summed, and an id's tables are averaged, weighed by
its uses.  Texts are dealt to tasks, and put in order there, by their ids and content: how
they lie in files changes no score.

Words are lower-cased (A-Z); a text is its words and one end.  The most frequent
``HEAD`` words travel to every task with their counts; occurrences of all others are
matched with the counts by a join.  A null or empty text is one end.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.tables import saved
from lanewise.llm.words import WordTable, WordValues, chunks, per_worker, sums, text_bytes
from lanewise.session import use_small_batches

HEAD = 200_000
CONTEXT = 8
WINDOW = 8
STATES = 32
KEY = 8
START_BYTES = 2_000_000
TASK_BYTES = 16_000_000
EPOCHS = 4
BATCH = 256
BLOCK = 16
START, STOP = 1, 2
END = b""
_CHUNK = 1_000_000


@dataclass
class AttentionModel:
    """Tables by subword id; the last row stands for positions before the text."""

    vocabulary: bytes
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray
    distance: np.ndarray
    emits: np.ndarray
    name: str = field(default_factory=lambda: uuid.uuid4().hex)


TABLES = {"query": KEY, "key": KEY, "value": STATES, "own": STATES}


class Places:
    """Where a batch has each id, to sum the rows of equal ids.

    In the ids' order, each block of ``BLOCK`` rows is summed by a small matrix of marks, and
    ids that go on into further blocks are put together afterwards.
    """

    def __init__(self, ids: np.ndarray):
        ids = ids.ravel()
        # Small integers are sorted by their digits, several times as fast.
        small = ids.astype(np.min_scalar_type(int(ids.max())))
        order = np.argsort(small, kind="stable")
        small, rows = small[order], -(-len(ids) // BLOCK) * BLOCK
        begins = np.ones(len(ids), bool)
        np.not_equal(small[1:], small[:-1], out=begins[1:])
        number = np.zeros(rows, np.int64)
        np.cumsum(begins, out=number[: len(ids)])
        number -= 1
        blocks = number.reshape(-1, BLOCK)
        within = (blocks - blocks[:, :1]).astype(np.int8)
        within.reshape(-1)[len(ids) :] = BLOCK
        self.marks = (within[:, None] == _BLOCK_ROWS).astype(np.float32)
        self.order = np.zeros(rows, np.int64)
        self.order[: len(ids)] = order
        first = np.flatnonzero(begins)
        self.ids = small[first].astype(np.int64)
        self.at = first // BLOCK * BLOCK + within.ravel()[first]
        self.further = np.flatnonzero(~begins[::BLOCK]) * BLOCK
        of = number[self.further]
        self.begins = np.flatnonzero(np.diff(of, prepend=-1))
        self.of = of[self.begins]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the values of each of ``ids``."""
        width = values.shape[-1]
        parts = self.marks @ values.reshape(-1, width).take(self.order, 0).reshape(-1, BLOCK, width)
        parts = parts.reshape(-1, width)
        total = parts.take(self.at, 0)
        if len(self.of):
            total[self.of] += np.add.reduceat(parts.take(self.further, 0), self.begins)
        return total


class Training:
    """Gradient steps on a model's tables, with the expected uses of each id by state."""

    def __init__(self, model: AttentionModel, seen: dict[str, np.ndarray] | None = None):
        self.model = replace(model, **{n: getattr(model, n).copy() for n in TABLES})
        self.seen = {n: seen[n].copy() if seen else np.full(len(model.key), 1e-6, np.float32) for n in TABLES}
        self.counts = np.zeros((len(model.key), STATES))

    def _step(self, name: str, ids: np.ndarray, slope: np.ndarray) -> None:
        """One Adagrad step on the rows that a batch used."""
        table, seen = getattr(self.model, name), self.seen[name]
        squares = seen[ids] + np.einsum("nw,nw->n", slope, slope) / slope.shape[1]
        seen[ids] = squares
        table[ids] = table.take(ids, 0) - slope * (0.3 / np.sqrt(squares))[:, None]

    def learn(self, xs: np.ndarray, ys: np.ndarray) -> None:
        """Learn from a batch of windows."""
        model, last, none = self.model, xs[:, CONTEXT - 1 :], ys < 0
        weights, states, (query, key, value) = attend(model, xs)
        cause = model.emits.take(ys, 0, mode="wrap")
        cause *= states
        cause /= _row_sums(cause)
        slope = np.subtract(states, cause, out=states)
        if none.any():
            cause[none] = slope[none] = 0
        emitted = Places(np.where(none, len(model.key) - 1, ys))
        self.counts[emitted.ids] += emitted.sums(cause)
        tilt = slope @ value.transpose(0, 2, 1)
        tilt -= np.einsum("nij,nij->ni", weights, tilt)[..., None]
        tilt *= weights
        of_last = np.empty((*last.shape, STATES + KEY), np.float32)
        of_last[..., :STATES] = slope
        np.matmul(tilt, key, out=of_last[..., STATES:])
        of_all = np.empty((*xs.shape, STATES + KEY), np.float32)
        np.matmul(weights.transpose(0, 2, 1), slope, out=of_all[..., :STATES])
        np.matmul(tilt.transpose(0, 2, 1), query, out=of_all[..., STATES:])
        for ids, slopes, names in (xs, of_all, ("value", "key")), (last, of_last, ("own", "query")):
            places = Places(ids)
            total = places.sums(slopes)
            self._step(names[0], places.ids, total[:, :STATES])
            self._step(names[1], places.ids, total[:, STATES:])


def _windows(texts: list[np.ndarray], nothing: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in windows with their context, the ids to predict (-1: none), and each one's place in the joined texts."""
    inputs, targets, places, at = [], [], [], 0
    for ids in texts:
        rows = -(-len(ids) // WINDOW)
        x = np.full(CONTEXT - 1 + rows * WINDOW, nothing)
        x[CONTEXT - 1 : CONTEXT - 1 + len(ids)] = np.concatenate([[START], ids[:-1]])
        y = np.full(rows * WINDOW, -1)
        y[: len(ids)] = ids
        inputs.append(np.lib.stride_tricks.sliding_window_view(x, CONTEXT - 1 + WINDOW)[::WINDOW])
        targets.append(y.reshape(rows, WINDOW))
        places.append(np.where(y >= 0, np.arange(len(y)) + at, -1).reshape(rows, WINDOW))
        at += len(ids)
    return np.concatenate(inputs), np.concatenate(targets), np.concatenate(places)


_BLOCK_ROWS = np.arange(BLOCK, dtype=np.int8)[:, None]
_GAP = np.arange(WINDOW)[:, None] + CONTEXT - 1 - np.arange(CONTEXT - 1 + WINDOW)
_MASK = (_GAP >= 0) & (_GAP < CONTEXT)


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums along the last axis, which is kept; a matrix product is much faster than ``sum`` on short rows."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], x.dtype)).reshape(*x.shape[:-1], 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    np.exp(np.clip(x, -60, 60, out=x), out=x)
    x /= _row_sums(x)
    return x


def attend(model: AttentionModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Attention weights and state weights of a batch of windows, and the queries, keys and values of its ids."""
    last = x[:, CONTEXT - 1 :]
    query, key, value = model.query.take(last, 0), model.key.take(x, 0), model.value.take(x, 0)
    score = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
    score += np.where(_MASK, model.distance[np.clip(_GAP, 0, CONTEXT - 1)], np.float32(-1e4))
    score += np.where(x == len(model.key) - 1, np.float32(-1e4), np.float32(0))[:, None]
    weights = _softmax(score)
    states = weights @ value
    states += model.own.take(last, 0)
    return weights, _softmax(states), (query, key, value)


def id_log_probs(model: AttentionModel, texts: list[np.ndarray], among: np.ndarray | None = None) -> np.ndarray:
    """Log10 probability of each id of the texts, one text after the other.

    With ``among``, marks by id, a second row has the probability that any marked id stands there.
    """
    x, y, places = _windows(texts, len(model.key) - 1)
    out = np.zeros((1 + (among is not None), sum(map(len, texts))))
    marked = None if among is None else model.emits[among].sum(0)
    for a in range(0, len(x), BATCH):
        states = attend(model, x[a : a + BATCH])[1]
        real = y[a : a + BATCH] >= 0
        at = places[a : a + BATCH][real]
        emits = model.emits.take(y[a : a + BATCH], 0, mode="wrap")
        out[0, at] = np.log10(np.einsum("nws,nws->nw", states, emits)[real])
        if marked is not None:
            out[1, at] = np.log10((states.reshape(-1, STATES) @ marked).reshape(real.shape)[real])
    return out if among is not None else out[0]


def first_ids(processor: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """Marks of the ids that begin a word or end the text; the last is for the place before a text."""
    return np.array([i == STOP or processor.id_to_piece(i).startswith("▁") for i in range(processor.get_piece_size())] + [False])


def word_log_probs(model: AttentionModel, begins: np.ndarray, words: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Log10 probability of each word after those before it; ``sizes`` has the number of ids of each word of all texts.

    A word that holds the beginning of another one has none, as that is how two words are read.
    """
    of_ids, of_begin = id_log_probs(model, words, begins)
    first = np.cumsum(sizes) - sizes
    flat = np.concatenate(words)
    total = np.add.reduceat(of_ids, first) - of_begin[first]
    ended = flat[first] == STOP
    # What follows the last word of a text is its end, so each word but the end has a next one.
    total[~ended] += of_begin[np.append(first[1:], 0)][~ended]
    total[np.add.reduceat(begins[flat].astype(np.int64), first) > 1] = -np.inf
    return total


def _emits(counts: np.ndarray, share: np.ndarray) -> np.ndarray:
    emits = counts + 2.0 * share[:, None]
    return (emits / emits.sum(0)).astype(np.float32)


def _share(uses: np.ndarray) -> np.ndarray:
    return (uses + 0.02) / (uses + 0.02).sum()


def started(vocabulary: bytes, texts: list[np.ndarray], epochs: int = EPOCHS) -> Training:
    """Fit the tables by gradient steps, and the states' distributions by expected counts."""
    size = sentencepiece.SentencePieceProcessor(model_proto=vocabulary).get_piece_size()
    rng = np.random.default_rng(0)

    def table(width: int, spread: float) -> np.ndarray:
        return (spread * rng.standard_normal((size + 1, width))).astype(np.float32)

    share = _share(np.bincount(np.concatenate([np.zeros(0, np.int64), *texts]), minlength=size + 1))
    emits = share[:, None] * np.exp(rng.standard_normal((size + 1, STATES)))
    training = Training(AttentionModel(
        vocabulary, table(KEY, 0.3), table(KEY, 0.3), table(STATES, 0.1), table(STATES, 0.5),
        np.linspace(0.5, -0.5, CONTEXT).astype(np.float32), (emits / emits.sum(0)).astype(np.float32)))
    if not texts:
        return training
    x, y, _ = _windows(texts, size)
    for _ in range(epochs):
        training.counts[:] = 0
        order = rng.permutation(len(x))
        for turn, a in enumerate(range(0, len(x), BATCH)):
            training.learn(x[order[a : a + BATCH]], y[order[a : a + BATCH]])
            if turn % 40 == 39 or a + BATCH >= len(x):
                training.model.emits = _emits(training.counts, share)
                training.counts *= 0.7
    return training


def train_attention(vocabulary: bytes, texts: list[np.ndarray], epochs: int = EPOCHS) -> AttentionModel:
    """A model of texts that fit in memory."""
    return started(vocabulary, texts, epochs).model


def _learned(model: AttentionModel, seen: dict[str, np.ndarray]):
    """What a task learns from its texts: by id, its uses, its tables times its uses, and its expected counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.vocabulary)
        training, rng, nothing = Training(model, seen), np.random.default_rng(0), len(model.key) - 1
        uses, table = np.zeros(nothing + 1), WordValues(lambda new: [_flat(_subwords(processor, new))], [np.int32])
        for batch in batches:
            for texts in chunks(batch.column(0), _CHUNK):
                words, lengths = table.numbers([[*t.lower().split(), END] for t in texts])
                ids = table.values[0]
                x, y, _ = _windows(np.split(ids.take(words), np.cumsum(sums(ids.lengths[words], lengths))[:-1]), nothing)
                uses += np.bincount(x.ravel(), minlength=nothing + 1)
                order = rng.permutation(len(x))
                for a in range(0, len(x), BATCH):
                    training.learn(x[order[a : a + BATCH]], y[order[a : a + BATCH]])
        used = np.flatnonzero((uses > 0) | training.counts.any(1))
        tables = [getattr(training.model, n)[used] * uses[used, None] for n in TABLES]
        learned = np.concatenate([uses[used, None], *tables, training.counts[used]], axis=1).astype(np.float32)
        for a in range(0, len(used), 5000):
            part = learned[a : a + 5000]
            lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * learned.shape[1], part.ravel())
            yield pa.record_batch([pa.array(used[a : a + 5000]), lists], ["id", "sums"])

    return run


def learn_everywhere(start: Training, texts: DataFrame) -> AttentionModel:
    """The model after a pass over all texts, given as a single column of bytes."""
    model, width = start.model, 1 + sum(TABLES.values()) + STATES
    # At most one row per id of the vocabulary reaches the driver.
    learned = (
        texts.mapInArrow(_learned(model, start.seen), "id bigint, sums array<float>")
        .groupBy("id").agg(*(F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width))).toArrow()
    )
    if not len(learned):
        return model
    sums = np.zeros((len(model.key), width))
    sums[learned["id"].to_numpy()] = np.stack([c.to_numpy() for c in learned.columns[1:]], axis=1)
    uses, at, tables = sums[:, :1], 1, {}
    for name, columns in TABLES.items():
        mean = sums[:, at : at + columns] / np.maximum(uses, 1)
        tables[name] = np.where(uses > 0, mean, getattr(model, name)).astype(np.float32)
        at += columns
    counts = sums[:, at:]
    return replace(model, **tables, emits=_emits(counts, _share(counts.sum(1))), name=uuid.uuid4().hex)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's words with their counts."""
    table, counts = WordTable(), np.zeros(0, np.int64)

    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array(table.take_new(), pa.binary()), pa.array(counts[: len(table)])], ["word", "n"])

    for batch in batches:
        for texts in chunks(batch.column(0)):
            numbers = np.concatenate([table.numbers([*t.lower().split(), END]) for t in texts])
            found = np.bincount(numbers, minlength=len(table))
            found[: len(counts)] += counts
            counts = found
            if table.full():
                yield counted()
                table, counts = WordTable(), np.zeros(0, np.int64)
    if table:
        yield counted()


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter(chain.from_iterable(rows), np.int32, int(lengths.sum())), lengths


def _subwords(processor, words: list[bytes]) -> list[list[int]]:
    return [i if w else [STOP] for w, i in zip(words, processor.encode([w.decode("utf-8", "replace") for w in words], num_threads=1))]


def _scores(model: AttentionModel, words: list[bytes], counts: np.ndarray, total: int, distinct: int):
    """Sums over a text's frequent words, and the rest with their own probabilities."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = per_worker("subwords", model.name, lambda: sentencepiece.SentencePieceProcessor(model_proto=model.vocabulary))
        head = per_worker("head", model.name, lambda: dict(zip(words, counts.tolist())))
        begins = per_worker("first ids", model.name, lambda: first_ids(processor))

        def find(new: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
            known = np.fromiter((head.get(w, -1) for w in new), np.int64, len(new))
            return [_flat(_subwords(processor, new)), (known, np.ones(len(new), np.int64))]

        table = per_worker("scored words", model.name, lambda: WordValues(find, [np.int32, np.int64]))
        for column in columns:
            for texts in chunks(column, _CHUNK):
                out = []
                split = [[*t.lower().split(), END] for t in texts]
                rows, lengths = table.numbers(split)
                ids, known = table.values[0], table.values[1].take(rows)
                sizes, ends = ids.lengths[rows], np.cumsum(lengths)
                of_words = word_log_probs(model, begins, np.split(ids.take(rows), np.cumsum(sums(sizes, lengths))[:-1]), sizes)
                for text, end in zip(split, ends.tolist()):
                    row = slice(end - len(text), end)
                    n, p = known[row], of_words[row]
                    common = n >= 0
                    share = (n[common] + 1) / (total + distinct + 1)
                    rare = np.flatnonzero(~common)
                    out.append({
                        "n_tokens": len(text), "n_known": int(common.sum()), "base": float(np.log10(share).sum()),
                        "score": float(np.log10((share + 10.0 ** p[common]) / 2).sum()),
                        "rare": [{"word": text[k], "p": float(p[k])} for k in rare],
                    })
                yield pa.array(out, _SCORED)

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "struct<n_tokens: bigint, n_known: bigint, base: double, score: double, rare: array<struct<word: binary, p: double>>>")


_SCORED = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
                     ("rare", pa.list_(pa.struct([("word", pa.binary()), ("p", pa.float64())])))])


def text_scores(docs: DataFrame, training: DataFrame, vocabulary: bytes, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``base_score`` sums the words' smoothed log10 shares alone.
    """
    # Learning takes texts batch by batch, so the batches must not depend on what the session ran before.
    use_small_batches(docs.sparkSession)
    learn = training.select(text_bytes(text).alias("text"), F.xxhash64(doc_id, text).alias("deal"))
    counts = learn.select("text").mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = saved(counts, "word-counts")
    total, distinct, size = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.col("n") * (F.length("word") + 1)), F.lit(0))).head()
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    # Copies of a text count once here, and a long one gives its beginning.
    keyed = learn.select(F.xxhash64("text").alias("key"), F.substring("text", 1, START_BYTES // 100).alias("text"))
    keys = keyed.select("key").distinct().orderBy("key").limit(max(1, START_BYTES // 1000))
    drawn = keyed.join(F.broadcast(keys), "key").groupBy("key").agg(F.min("text").alias("text")).orderBy("key").toArrow()
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    first, held = [], 0
    for row in drawn["text"].to_pylist():
        held += len(row or b"")
        if held <= START_BYTES:
            first.append(np.array([i for x in _subwords(processor, [*(row or b"").lower().split(), END]) for i in x]))
    # Few tasks with many texts each learn more than many with few, and send less.
    dealt = learn.repartition(max(1, -(-size // TASK_BYTES)), "deal").sortWithinPartitions("deal", "text").select("text")
    model = learn_everywhere(started(vocabulary, first), dealt)
    scored = docs.select(F.col(doc_id).alias("doc_id"), _scores(
        model, head["word"].to_pylist(), head["n"].to_numpy(), total, distinct)(text_bytes(text)).alias("s"))
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "s.*"), "scores")
    share = (F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total + distinct + 1))
    rare = (
        scored.select("row", F.inline("rare")).join(counts, "word", "left")
        .groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(share)).alias("more_base"),
                            F.sum(F.log10((share + F.pow(F.lit(10.0), "p")) / 2)).alias("more_score"))
    )
    zero = F.lit(0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"))
