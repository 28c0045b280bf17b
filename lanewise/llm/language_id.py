"""Language identification by piece probabilities, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A
text's likelihood in a language is the sum over all ways to cut it into pieces,
which the forward algorithm gives without listing them.  No piece spans a word
boundary, so a text's log-likelihood is the sum over its words, and each distinct
word runs through the forward algorithm once per worker.

Training is expectation-maximisation: every pass over the labelled texts sums,
per language, how often each piece is expected among the segmentations of each
word.  The first pass weighs segmentations by the vocabulary's own ranking.
Tasks send only sums per language and piece, at most the vocabulary's size times
the number of languages.

Texts are lower-cased (A-Z).  A text that is null or has no letter gets the
language ``und`` and score 0, as does every text if no labelled row was given.
Languages tie in favour of the first by name.

A model :func:`with_noise` can also answer ``zxx``, no linguistic content: the text
reads more like characters drawn at random than like any learned language.  Words
with a digit, such as phone numbers and keys, say nothing there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.pieces import SPACE, Lattice, Vocabulary
from lanewise.llm.words import WordTable, WordValues, chunks, per_worker, release, sums, text_bytes
from lanewise.session import use_small_batches

UNDETERMINED = "und"
NOISE = "zxx"
#: Characters that random text is drawn from: about as many as a keyboard has.
NOISE_CHARACTERS = 96
PASSES = 1
SMOOTHING = 0.05
#: Words whose segmentations are summed together.
BATCH = 10_000


@dataclass
class LanguageModel:
    """``log_probs[piece, language]``; the last row is for characters outside the vocabulary."""

    vocabulary: bytes
    languages: list[str]
    log_probs: np.ndarray
    skips_digits: bool = False
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def _spelled(words: list[bytes]) -> list[str]:
    return [SPACE + w.decode("utf-8", "replace") for w in words]


def forward(lattice: Lattice, log_probs: np.ndarray) -> np.ndarray:
    """Log-probability of each node: the sum over all segmentations of what lies before it."""
    at = np.full((lattice.nodes, log_probs.shape[1]), -np.inf)
    at[lattice.first] = 0.0
    for edges, opens in lattice.steps():
        x = at[lattice.start[edges]] + log_probs[lattice.piece[edges]]
        top = np.maximum.reduceat(x, opens)
        sizes = np.diff(opens, append=len(x))
        total = np.add.reduceat(np.exp(x - np.repeat(top, sizes, axis=0)), opens)
        at[lattice.end[edges][opens]] = top + np.log(total)
    return at


def expected_pieces(lattice: Lattice, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Expected uses of each piece per language, with each word counted ``weights[word, language]`` times."""
    at = forward(lattice, log_probs)
    mass = np.zeros((lattice.nodes, weights.shape[1]))
    mass[lattice.last] = weights
    used = np.zeros((len(lattice.start), weights.shape[1]))
    for edges, _ in reversed(list(lattice.steps())):
        start, end = lattice.start[edges], lattice.end[edges]
        share = np.exp(at[start] + log_probs[lattice.piece[edges]] - at[end])
        used[edges] = share * mass[end]
        mass[start] += used[edges]  # within a step, each start node occurs once
    rows = len(log_probs)
    return np.stack([np.bincount(lattice.piece % rows, u, rows) for u in used.T], axis=1)


def _count_pieces(model: LanguageModel):
    """A task's expected piece counts per language, from rows of (language, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = per_worker("vocabulary", model.key, lambda: Vocabulary(model.vocabulary))
        table, languages, counts = WordTable(), {}, []

        def counted() -> pa.RecordBatch:
            rows = [np.concatenate([c, np.zeros(len(table) - len(c), np.int64)]) for c in counts]
            # Before the first pass, one shared set of probabilities weighs the segmentations.
            columns = [model.languages.index(x) for x in languages] if model.languages else [0]
            weights, words = np.stack(rows, axis=1), table.take_new()
            total = np.zeros((len(model.log_probs), len(languages)))
            for a in range(0, len(words), BATCH):
                lattice = Lattice(vocabulary, _spelled(words[a : a + BATCH]))
                total += expected_pieces(lattice, model.log_probs[:, columns], weights[a : a + BATCH])
            piece, language = np.nonzero(total)
            names = pa.array(list(languages), pa.string())
            return pa.record_batch(
                [names.take(pa.array(language)), pa.array(piece), pa.array(total[piece, language])],
                ["language", "piece", "uses"],
            )

        for batch in batches:
            names = batch.column(0).to_pylist()
            at = 0
            for texts in chunks(batch.column(1)):
                for language, text in zip(names[at : at + len(texts)], texts):
                    if language not in languages:
                        languages[language] = len(languages)
                        counts.append(np.zeros(0, np.int64))
                    k = languages[language]
                    numbers = table.numbers(text.lower().split())
                    if len(table) > len(counts[k]):
                        grown = np.zeros(2 * len(table), np.int64)
                        grown[: len(counts[k])] = counts[k]
                        counts[k] = grown
                    np.add.at(counts[k], numbers, 1)
                at += len(texts)
                if table.full():
                    counts = [c[: len(table)] for c in counts]
                    yield counted()
                    table, languages, counts = WordTable(), {}, []
        if table:
            counts = [c[: len(table)] for c in counts]
            yield counted()
            table, counts = WordTable(), []
            release()

    return run


def train_languages(labelled: DataFrame, vocabulary: bytes, text: str = "text", language: str = "lang",
                    passes: int = PASSES) -> LanguageModel:
    """Piece probabilities of every language named in ``labelled``; rows without text or language teach nothing."""
    use_small_batches(labelled.sparkSession)
    size = Vocabulary(vocabulary).size
    prior = 1.0 / (np.arange(size + 1) + 50.0)
    model = LanguageModel(vocabulary, [], np.log(prior / prior.sum())[:, None])
    rows = labelled.select(F.col(language).cast("string"), text_bytes(text)).dropna()
    for _ in range(passes):
        # At most one row per language and piece of the vocabulary reaches the driver.
        sums = (
            rows.mapInArrow(_count_pieces(model), "language string, piece bigint, uses double")
            .groupBy("language", "piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        languages = sorted(set(sums["language"].to_pylist()))
        if not languages:
            return LanguageModel(vocabulary, [], np.zeros((size + 1, 0)))
        uses = np.full((size + 1, len(languages)), SMOOTHING)
        column = np.searchsorted(np.array(languages, object), np.array(sums["language"].to_pylist(), object))
        uses[sums["piece"].to_numpy(), column] += sums["uses"].to_numpy()
        model = LanguageModel(vocabulary, languages, np.log(uses / uses.sum(0)))
    return model


def with_noise(model: LanguageModel) -> LanguageModel:
    """The model with one more language, in which all characters are equally likely and none depends on others."""
    vocabulary = Vocabulary(model.vocabulary)
    noise = np.full((len(model.log_probs), 1), -np.inf)
    noise[[i for piece, i in vocabulary.ids.items() if len(piece) == 1]] = noise[-1] = -np.log(NOISE_CHARACTERS)
    return LanguageModel(model.vocabulary, [*model.languages, NOISE], np.hstack([model.log_probs, noise]), skips_digits=True)


def predicted_language(model: LanguageModel, text: str | Column = "text") -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1), the posterior probability of that language."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = per_worker("vocabulary", model.key, lambda: Vocabulary(model.vocabulary))
        width = len(model.languages)

        def find(words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
            spelled = _spelled(words)
            lattice = Lattice(vocabulary, spelled)
            lettered = np.fromiter((any(map(str.isalpha, w)) for w in spelled), bool, len(words))
            fits = forward(lattice, model.log_probs)[lattice.last]
            if model.skips_digits:
                fits[[any(map(str.isdigit, w)) for w in spelled]] = 0.0
            return [(fits.ravel(), np.full(len(words), width)), (lettered, np.ones(len(words), np.int64))]

        known = per_worker("languages", model.key, lambda: WordValues(find, [np.float64, bool], batch=BATCH))
        for column in columns:
            for texts in chunks(column):
                numbers, lengths = known.numbers([t.lower().split() for t in texts])
                fits = known.values[0].take(numbers).reshape(len(numbers), width)
                sure = (sums(known.values[1].take(numbers), lengths) > 0) & (width > 0)
                names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                ends = np.cumsum(lengths)
                for i in np.flatnonzero(sure).tolist():
                    fit = fits[ends[i] - lengths[i] : ends[i]].sum(0)
                    best = int(fit.argmax())
                    names[i] = model.languages[best]
                    scores[i] = 1.0 / np.exp(fit - fit[best]).sum()
                yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "struct<lang string, score double>")(text_bytes(text))

