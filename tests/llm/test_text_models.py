"""Language identification, token counts, encoding and language-model scores against plain versions."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lanewise.llm import attention_lm, language_id, piece_counts, piece_encoding
from lanewise.llm.pieces import SPACE, Lattice, Vocabulary, model_path

# Made-up texts with odd white space, unknown characters and nothing at all.
ODD = ["", " ", "a  b", "\n\n", "日本語 und ü🎉\t\r\nx ", "a" * 300, "x " * 500, None, "the the the"]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(model_path(), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def vocabulary(model) -> Vocabulary:
    return Vocabulary(model)


def segmentations(vocabulary: Vocabulary, text: str):
    """All ways to cut a short text, as lists of piece ids (-1: no piece)."""
    if not text:
        yield []
        return
    for n in range(1, len(text) + 1):
        piece = vocabulary.ids.get(text[:n], -1 if n == 1 else None)
        if piece is not None:
            for rest in segmentations(vocabulary, text[n:]):
                yield [piece, *rest]


def test_forward_sums_all_segmentations(vocabulary):
    rng = np.random.default_rng(1)
    log_probs = np.log(rng.random((vocabulary.size + 1, 2)) / vocabulary.size)
    words = [SPACE + w for w in ("the", "others", "ü🎉a", "x")]
    lattice = Lattice(vocabulary, words)
    found = language_id.forward(lattice, log_probs)[lattice.last]
    for word, row in zip(words, found):
        total = sum(np.exp(log_probs[cut].sum(0)) for cut in segmentations(vocabulary, word))
        assert np.allclose(np.log(total), row)


def test_languages_of_unseen_texts(spark, model):
    # Made-up training texts in two invented languages.
    rows = [(f"kala mora {'tiki ' * (i % 3)}sula", "aa") for i in range(20)] + [(f"strunz grelp {'wurft ' * (i % 3)}knarz", "bb") for i in range(20)]
    labelled = spark.createDataFrame([*rows, (None, "aa"), ("kala", None)], "text string, lang string")
    trained = language_id.train_languages(labelled, model)
    assert trained.languages == ["aa", "bb"]
    texts = spark.createDataFrame([("sula tiki",), ("wurft strunz",), ("123 !",), (None,), ("",)], "text string")
    found = [tuple(r[0]) for r in texts.select(language_id.predicted_language(trained)).collect()]
    assert [f[0] for f in found] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= f[1] <= 1 for f in found)
    nothing = language_id.train_languages(labelled.limit(0), model)
    assert {r[0]["lang"] for r in texts.select(language_id.predicted_language(nothing)).collect()} == {"und"}


def test_random_characters_are_no_language(spark, model):
    # Made-up texts in an invented language, keys and random letters.
    rng = np.random.default_rng(2)
    words = ["kala", "mora", "tiki", "sula", "venna", "oro"]
    labelled = spark.createDataFrame([(" ".join(rng.choice(words, 40)), "aa") for _ in range(50)], "text string, lang string")
    trained = language_id.with_noise(language_id.train_languages(labelled, model))
    random = " ".join("".join(rng.choice(list("bcdfghjkqvwxz"), 9)) for _ in range(20))
    texts = [" ".join(rng.choice(words, 9)), f"sula tiki {'9f3kx82bq7z1 ' * 50}", random, "", None, "4711"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = dict(rows.select("n", language_id.predicted_language(trained)["lang"]).collect())
    assert list(map(found.get, range(6))) == ["aa", "aa", "zxx", "und", "und", "und"]


def best_cut(vocabulary: Vocabulary, text: str) -> list[int]:
    """Whole-text Viterbi without a window."""
    best = [(0.0, [])]
    for end in range(1, len(text) + 1):
        options = []
        for start in range(max(0, end - vocabulary.longest), end):
            piece = vocabulary.ids.get(text[start:end])
            if piece is not None:
                options.append((best[start][0] + vocabulary.scores[piece], [*best[start][1], piece]))
        if text[end - 1] not in vocabulary.ids:
            raw = [int(vocabulary.byte_ids[b]) for b in text[end - 1].encode()]
            options.append((best[end - 1][0] + vocabulary.unknown_score, best[end - 1][1] + raw))
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


def test_streaming_search_equals_whole_search(vocabulary, model):
    encoder = piece_encoding.StreamingEncoder(vocabulary)
    counter = piece_counts.PieceCounter(model)
    for text in ("internationalisation" * 20, "a" * 500, "日本🎉ü" * 30, SPACE * 9 + "word", "".join(f"th{i}er" for i in range(60))):
        expected = best_cut(vocabulary, text)
        assert encoder.encode(text) == expected
        assert counter.counts([text])[0] == len(expected)


def test_columns_equal_a_search_of_the_whole_text(spark, model, vocabulary):
    texts = ["def f():\n    return 1\n\n        x = ''  ", "  two  spaces ", " ", "a \n  b\r\n};\r", *filter(None, ODD), "the end.  Then" * 40]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, ids int").repartition(2)
    found = rows.select("text", piece_encoding.encoded(model).alias("e"), piece_counts.token_count(model).alias("n")).collect()
    for row in found:
        expected = best_cut(vocabulary, SPACE + row.text.replace(" ", SPACE))
        assert row.e.ids == expected and row.e.intact and row.n == len(expected)


def test_ids_decode_to_the_text(spark, model):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "i int, text string")
    found = rows.select("text", piece_encoding.encoded(model).alias("e"), piece_counts.token_count(model).alias("n")).collect()
    assert all(r.e.intact for r in found if r.text is not None)
    assert [len(r.e.ids) for r in found] == [r.n for r in found]
    library = SentencePieceProcessor(model_proto=model)
    assert all(library.decode(list(r.e.ids)) == r.text for r in found if r.text and r.text.strip())


def test_language_model_scores(spark, model):
    texts = ["the cat sat on the mat", "The dog sat", "", None, "zyx " * 40, "the cat sat on the mat"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, score int")
    found = {r.doc_id: r for r in attention_lm.text_scores(docs, docs.where("doc_id < 4"), model).collect()}
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for row in words[:4] for w in row)
    total, distinct = sum(counts.values()), len(counts)
    for i, row in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in row)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(row), sum(w in counts for w in row), total)
        assert math.isfinite(found[i].score) and found[i].score < 0
    assert found[0].score == pytest.approx(found[5].score)


def test_attention_learns_from_short_texts_beyond_the_first(spark, model, monkeypatch):
    monkeypatch.setattr(attention_lm, "START_BYTES", 2000, raising=False)
    # Made-up texts of few bytes, in which each word is followed by the next one of a fixed order.
    words = "one two three four five six seven eight nine ten".split()
    texts = [" ".join((words * 3)[i % 10 : i % 10 + 12 + i % 7]) for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(words), " ".join(words[::-1])])), "doc_id bigint, text string")
    found = attention_lm.text_scores(docs, docs.where("doc_id < 3000"), model).where("doc_id >= 3000").orderBy("doc_id").collect()
    assert found[0].base_score == pytest.approx(found[1].base_score)
    assert found[0].score > found[1].score + 1


def test_each_id_sees_its_full_context_once(vocabulary, model):
    rng = np.random.default_rng(2)
    texts = [rng.integers(3, 400, n) for n in (1, 31, 32, 33, 150)]
    trained = attention_lm.train_attention(model, texts, epochs=1)
    together = attention_lm.id_log_probs(trained, texts)
    at = 0
    for ids in texts:
        for k in range(len(ids)):
            # The last id of a text that begins at most a context earlier has the same probability.
            short = attention_lm.id_log_probs(trained, [ids[: k + 1]])[-1]
            assert together[at + k] == pytest.approx(short, rel=1e-4)
        at += len(ids)


def test_probabilities_sum_to_one(model):
    trained = attention_lm.train_attention(model, [np.arange(3, 60)], epochs=1)
    assert np.allclose(trained.emits.sum(0), 1, atol=1e-3)
    assert os.environ["TOKENIZER_DIR"]


def test_words_together_have_at_most_one(model):
    library = SentencePieceProcessor(model_proto=model)
    begins = attention_lm.first_ids(library)
    words = [b"a", b"an", b"ant", b"the", b"then", b"ants", b"them", b"thesis", b""]
    ids = [np.array(i) for i in attention_lm._subwords(library, words)]
    rng = np.random.default_rng(5)
    texts = [np.concatenate([*(ids[k] for k in rng.integers(0, 8, 6)), ids[8]]) for _ in range(300)]
    trained = attention_lm.train_attention(model, texts, epochs=3)
    for before in (0, 3, 5):
        total = 0.0
        for word in ids:
            # The end follows; what stands there doesn't matter to the word's own probability.
            text = [ids[before], word] if word is ids[8] else [ids[before], word, ids[8]]
            found = attention_lm.word_log_probs(trained, begins, [np.concatenate(text)], np.array([len(t) for t in text]))
            total += 10 ** found[1]
        assert 0.8 < total <= 1.0001
    joined = np.concatenate([ids[0], ids[3]])
    assert attention_lm.word_log_probs(trained, begins, [np.append(joined, 2)], np.array([len(joined), 1]))[0] == -np.inf


def test_scores_do_not_depend_on_how_texts_lie_in_files(spark, model, monkeypatch):
    monkeypatch.setattr(attention_lm, "TASK_BYTES", 4000)
    rng = np.random.default_rng(6)
    docs = spark.createDataFrame([(i, " ".join(f"word{k}" for k in rng.zipf(1.5, 20) % 50)) for i in range(300)], "doc_id bigint, text string")
    one, other = ({r.doc_id: r.score for r in attention_lm.text_scores(d, d, model).collect()} for d in (docs.coalesce(1), docs.orderBy(F.desc("doc_id")).repartition(5)))
    assert one == pytest.approx(other, rel=1e-6)


def test_rows_of_equal_ids_are_summed_in_blocks():
    rng = np.random.default_rng(5)
    # Made-up ids: one fills many blocks, others come once; the last block is seldom full.
    for size in (1, 15, 16, 17, 700, 5003):
        ids = np.where(rng.random(size) < 0.4, 7, rng.integers(0, 70_000, size))
        values = rng.standard_normal((size, 5)).astype(np.float32)
        expected = np.zeros((70_000, 5))
        np.add.at(expected, ids, values)
        places = attention_lm.Places(ids)
        assert places.ids.tolist() == sorted(set(ids.tolist()))
        np.testing.assert_allclose(places.sums(values), expected[places.ids], atol=1e-3)
