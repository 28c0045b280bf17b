"""Byte-level encoding, alignment of tokenizers and the audit of sources against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from lanewise.llm import byte_bpe, source_divergence, text_units, token_alignment, words
from lanewise.llm.pieces import model_path


def read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def odd_texts(count: int, seed: int = 1) -> list[str | None]:
    """Made-up texts of few different characters, so that white space, signs and letters meet in many ways."""
    rng = random.Random(seed)
    letters = "ab  \n\t'sé日\x1c =1tre \x85e.▁\r;)ﬁ　"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(16))) for _ in range(count)]
    return [*texts, None, "", " ", "<|endoftext|> <s> x</s>", "a" * 5000, "x\n" * 3000, *texts[:3]]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return read(byte_bpe.ranks_path())


def library(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})


def test_units_join_to_the_text_and_are_encoded_alike(ranks):
    encoder, plain = byte_bpe.ByteEncoder(byte_bpe.read_ranks(ranks)), library(ranks)
    for text in filter(None, odd_texts(3000)):
        units = text_units.spaced_units(text)
        assert " ".join(units) == text
        assert [i for k, u in enumerate(units) for i in encoder.encode(" " * (k > 0) + u)] == plain.encode_ordinary(text)


def test_leftmost_pair_of_the_lowest_rank_merges_first():
    # A made-up vocabulary in which a merge makes a pair of a lower rank than its own.
    tokens = [b"a", b"b", b"c", b"abc", b"bc", b"aa", b"cab", b"ab"]
    ranks = {t: i for i, t in enumerate(tokens)}
    ranks |= {bytes([b]): 100 + b for b in range(256) if bytes([b]) not in ranks}
    encoder = byte_bpe.ByteEncoder(ranks)
    plain = tiktoken.Encoding("plain", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 30)))
        assert encoder.merged(text) == plain.encode_ordinary(text)


def test_byte_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    texts = odd_texts(500)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    found = docs.select("text", byte_bpe.encoded(ranks).alias("packed")).repartition(3)
    found = found.select("text", "packed", byte_bpe.decoded(ranks, "packed").alias("back")).collect()
    plain = library(ranks)
    assert len(found) == len(texts)
    for row in found:
        assert np.frombuffer(row.packed, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert row.back.decode() == (row.text or "")
    assert docs.limit(0).select(byte_bpe.encoded(ranks)).count() == 0


def test_small_word_tables_change_nothing(spark, ranks, monkeypatch):
    encoder = byte_bpe.ByteEncoder(byte_bpe.read_ranks(ranks))
    def find(units):
        ids = [encoder.encode(u) for u in units]
        return [(np.array(sum(ids, []), np.uint32), np.array([len(i) for i in ids]))]

    small = words.WordValues(find, ["<u4"], limit=2000, batch=7)
    for text in filter(None, odd_texts(300)):
        numbers, lengths = small.numbers([text.split(" "), ["a", text]])
        expected = [encoder.encode(u) for u in [*text.split(" "), "a", text]]
        assert small.values[0].take(numbers).tolist() == sum(expected, [])
        assert lengths.tolist() == [text.count(" ") + 1, 2]


def plain_alignment(pair: token_alignment.TokenizerPair, pieces: SentencePieceProcessor, text: str | None):
    """Groups of whole texts, found by walking through both lists of tokens."""
    if not text:
        return 0, 0, "", []
    a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    bytes_a, bytes_b = ([table[i].as_py() for i in ids] for table, ids in ((pair.bytes_a, a), (pair.bytes_b, b)))
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return 0, 0, "", []
    ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = int(np.searchsorted(ends_a, end)) + 1, int(np.searchsorted(ends_b, end)) + 1
        groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
        links.append((a[k - 1], b[m - 1]))
        i, j = k, m
    return len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("common", [3, 200_000])
def test_aligned_tokens(spark, common):
    byte_level, pieces = read(token_alignment.byte_tokenizer_path()), read(model_path())
    texts = odd_texts(400, seed=2)
    docs = spark.createDataFrame(list(enumerate(texts)), "row int, text string").repartition(3)
    docs = docs.select("row", "text", token_alignment.aligned(byte_level, pieces).alias("f")).select("row", "text", "f.*")
    links_of = {r.row: [tuple(link) for link in r.links] for r in docs.collect()}
    found = token_alignment.with_link_support(docs, common).collect()
    pair, processor = token_alignment.TokenizerPair(byte_level, pieces), SentencePieceProcessor(model_proto=pieces)
    expected = {i: plain_alignment(pair, processor, t) for i, t in enumerate(texts)}
    counts = Counter(link for e in expected.values() for link in e[3])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(found) == len(texts)
    for row in found:
        n_a, n_b, groups, links = expected[row.row]
        assert (row.n_a, row.n_b, row.groups, links_of[row.row], row.n_links) == (n_a, n_b, groups, links, len(links))
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)


def plain_divergence(rows: list[tuple], min_docs: int, listed: int) -> list[tuple]:
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower)
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    out = []
    for lang, docs in spread.items():
        kept = {t for t, n in docs.items() if n >= min_docs}
        groups = {s: Counter({t: n for t, n in c.items() if t in kept}) for (name, s), c in counts.items() if name == lang}
        whole = sum(groups.values(), Counter())
        shares = {s: {t: 1 + 10**9 * (c[t] + 1) // (c.total() + len(kept)) for t in kept} for s, c in [*groups.items(), (None, whole)]}
        for s in groups:
            p, q = shares[s], shares[None]
            pairs = [(-sum((p[t] - x[t]) ** 2 // x[t] for t in kept), o.encode()) for o, x in shares.items() if o not in (s, None)]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if groups[s][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


@pytest.mark.parametrize("digest_bits", [4, 64])
def test_wording_of_sources(spark, digest_bits):
    rng = random.Random(5)
    vocabulary = "the The cat sat MAT é日 ÀÉ x-y z2z under_score ß".split()
    rows = [(" ".join(rng.choices(vocabulary, range(1, 12), k=rng.randrange(12))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]))
            for _ in range(200)]
    rows += [(None, "en", "a"), ("", "fr", "only"), ("1 2", "fr", None), *rows[:5]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, part string").repartition(4)
    found = source_divergence.divergence(docs, listed=4, digest_bits=digest_bits)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 3, 4)
    assert source_divergence.divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    for count, total, kinds in ((10**13, 3 * 10**14, 10**7), (0, 5, 1), (5, 5, 1), (0, 0, 1)):
        assert source_divergence.share(np.array(count), np.array(total), np.array(kinds)) == 1 + 10**9 * (count + 1) // (total + kinds)
