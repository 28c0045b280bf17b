"""Quality rules, near duplicates, toxicity, packing and web captures against plain versions."""

from __future__ import annotations

import gzip
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanewise.llm import embedding_dedup, near_dedup, packing, quality_rules, toxicity, warc
from lanewise.operators.components import connected_components


def components(nodes, links):
    """Smallest reachable node of each node."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (300, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint").repartition(6)).collect()}
    expected = components({n for pair in links for n in pair} - {300}, links[:-1])
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_quality_counts(spark):
    texts = ["", None, "a b c a b c a b c d", "x\n\nx\n x\nx", "# a | b <c>", "one two", "a a a a a a", "w " * 3000, "a b c\x0bd a b c d", "🎉 ü"]
    found = quality_rules.quality(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in sorted(found):
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (row.base_failed and row.kept)


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, width, percent):
    rng = np.random.default_rng(width)
    texts = ["", None, "one", "One", "two words", "two words", " \n"]
    for size in (8, 60, 300):
        base = [f"w{i}" for i in rng.integers(0, 5000, size)]
        for edits in (0, 0, 1, 1, 2, 3, 4, 6, 9, 12):
            copy = list(base)
            for k in rng.integers(0, size, edits * size // 100 + (edits > 0)):
                copy[k] = f"new{rng.integers(0, 9999)}"
            texts.append(" ".join(copy))
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        n = min(width, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, digest int")
    found = near_dedup.near_duplicates(docs, width=width, percent=percent).collect()
    expected = components(sets, links)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_near_copies_in_the_bucket_of_a_foreign_text(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 2)
    base = [f"w{i}" for i in range(400)]
    copies = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(0, 400, 20)]

    def digest(text: str) -> bytes:
        return xxhash.xxh3_128_digest(near_dedup.shingles(text.encode(), 5).tobytes())

    # Half of the text shares some bands with the copies; the smallest digest makes it the head of their buckets.
    halves = (" ".join([*base[:200], f"end{k}"]) for k in range(100_000))
    foreign = next(t for t in halves if digest(t) < min(map(digest, copies)))
    docs = spark.createDataFrame(list(enumerate([*copies, foreign])), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: 0 for i in range(20)} | {20: 20}


def test_a_group_of_near_copies_is_not_listed_pair_by_pair(spark, monkeypatch):
    base = [f"w{i}" for i in range(400)]
    copies = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(0, 360, 6)]
    compared, saved = [], near_dedup.saved

    def counted(df, name):
        out = saved(df, name)
        compared.append(out.count() if name == "pairs" else 0)
        return out

    def digest(text: str) -> bytes:
        return xxhash.xxh3_128_digest(near_dedup.shingles(text.encode(), 5).tobytes())

    # Made-up texts that share three quarters of their words with the copies and head their buckets.
    first, foreign = min(map(digest, copies)), []
    for n in range(80):
        others = (" ".join([*base[: 4 * n], *(f"end{n}-{k}-{i}" for i in range(100)), *base[4 * n + 100 :]]) for k in range(100_000))
        foreign.append(next(t for t in others if digest(t) < first))
    monkeypatch.setattr(near_dedup, "saved", counted)
    docs = spark.createDataFrame(list(enumerate([*copies, *foreign])), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: 0 if i < len(copies) else i for i in range(len(copies) + len(foreign))}
    assert sum(compared) < 10 * len(copies), compared


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(columns):
        for column in columns:
            yield pa.array([column.nbytes] * len(column), pa.int64())

    sizes.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    texts = spark.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("word "), 1000).alias("text"))
    spark.conf.unset(key)
    near_dedup.near_duplicates(texts.limit(2), doc_id="id")
    largest = texts.select(F.arrow_udf(sizes, "bigint")("text").alias("n")).agg(F.max("n")).head()[0]
    assert largest < 6_000_000
    spark.conf.set(key, "1m")
    near_dedup.near_duplicates(texts.limit(2), doc_id="id")
    assert spark.conf.get(key) == "1m"
    spark.conf.unset(key)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(None, text, "a"), (7, text, "b"), (7, text, "c"), (9, text + " more", "d"), (None, None, "e"), (3, "other", "f"), (None, "lone", "g")]
    kept = near_dedup.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, component string"))
    names = {r.component for r in kept.collect()}
    assert kept.columns == ["doc_id", "text", "component"]
    assert len(names & {"b", "c"}) == 1 and names - {"b", "c"} == {"e", "f", "g"}


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((12, 16))
    rows = [(centres[i % 12] + 0.12 * rng.standard_normal(16)).tolist() for i in range(150)] + rng.standard_normal((60, 16)).tolist()
    rows += [rows[0], rows[0], [0.0] * 16, None, [None] * 16, [float("nan")] * 16, [1.0], []]
    vectors = spark.createDataFrame([(i, r, 1) for i, r in enumerate(rows)], "vec_id bigint, embedding array<float>, component_id int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(vectors).collect()}
    data = embedding_dedup.unit(np.array(rows[:212], np.float32))
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(data @ data.T >= 0.9, 1)))]
    degree = Counter(x for pair in links for x in pair)
    expected = components(range(len(rows)), links)
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {i: (degree[i], expected[i]) for i in range(len(rows))}


def test_links_of_small_groups_in_a_large_table(spark, monkeypatch):
    # The sample is so small against the table that it holds hardly any of the pairs.
    monkeypatch.setattr(embedding_dedup, "SAMPLE", 300)
    monkeypatch.setattr(embedding_dedup, "TILE", 256)
    rng = np.random.default_rng(3)
    first, way = (embedding_dedup.unit(rng.standard_normal((3000, 64))) for _ in range(2))
    way = embedding_dedup.unit(way - (way * first).sum(1, keepdims=True) * first)
    second = 0.905 * first + (1 - 0.905**2) ** 0.5 * way
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert found.where("n_links = 1 and component_id = vec_id % 3000").count() >= 0.995 * 6000


def test_toxicity_of_unseen_texts(spark):
    # Made-up insults among made-up neutral words.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        words = [f"word{k}" for k in rng.integers(0, 60, 30)]
        toxic = i % 5 == 0
        if toxic:
            words[rng.integers(0, 30)] = ["grobian", "dolt!", "oaf"][i % 3]
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    found = {r.doc_id: r.score for r in toxicity.toxicity(docs, docs.where("doc_id < 300")).collect()}
    assert all((found[i] >= 0.5) == bool(label) for i, _, label in rows[300:400])
    assert found[900] == found[901] < 0.5
    assert {r.score < 0.5 for r in toxicity.toxicity(docs, docs.limit(0)).collect()} == {True}


def test_label_model_tells_good_voters_from_bad():
    rng = np.random.default_rng(4)
    truth = rng.random(20_000) < 0.2
    votes = np.stack([np.where(truth, rng.random(20_000) < hit, rng.random(20_000) < miss) for hit, miss in ((0.9, 0.02), (0.8, 0.05), (0.7, 0.05), (0.3, 0.25))], 1)
    learned = toxicity.label_model(votes.astype(int), np.full(20_000, -1), np.ones(20_000))
    assert ((learned["posterior"] > 0.5) == truth).mean() > 0.95
    assert np.allclose(learned["accuracy"][1], [0.9, 0.8, 0.7, 0.3], atol=0.06)


def test_packed_pieces(spark):
    with open(packing.tokenizer_path(), "rb") as file:
        data = file.read()
    rng = np.random.default_rng(5)
    texts = [" ".join(["word"] * n) for n in rng.integers(0, 90, 300)] + [None, "", "Ünï <|endoftext|> 'tis 日本 " * 30, "x " * 500, "a<|ENDOFTEXT|>B <|endoftext|>"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    found = packing.packed(docs, data, length=64).toPandas()
    library, expected = Tokenizer.from_str(data.decode()), set()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(i, k // 64, k, len(ids[k : k + 64]), zlib.crc32(ids[k : k + 64].tobytes())) for k in range(0, len(ids), 64)}
    assert set(zip(found.doc_id, found.piece, found.start, found.length, found.ids_crc32)) == expected and len(found) == len(expected)
    rows = found.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    bound = packing.lower_bound(np.bincount(found.length, minlength=65), 64)
    assert bound <= found.sequence_id.nunique() <= bound + 2


def test_lower_bound_holds_for_best_packings():
    assert packing.lower_bound(np.bincount([6, 6, 6], minlength=11), 10) == 3
    assert packing.lower_bound(np.bincount([5, 5, 5], minlength=11), 10) == 2
    assert packing.lower_bound(np.bincount([4, 4, 4], minlength=11), 10) == 2
    rng = np.random.default_rng(6)
    for _ in range(50):
        lengths = rng.integers(1, 31, 40)
        assert packing.lower_bound(np.bincount(lengths, minlength=31), 30) <= packing.best_fit(lengths, 30)[2]


def test_capture_derivatives(spark):
    # A made-up capture of a made-up page.
    page = "<html><head><title>A &amp; B</title></head><body><p>One <b>two</b></p><script>no()</script><a href='/x y'>go</a></body></html>".encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Note: kept\r\n\r\n" + page
    fields = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Date", "2024-01-01T00:00:00Z"),
              ("WARC-Target-URI", "http://example.org/"), ("WARC-Payload-Digest", warc.digest(page))]
    good = warc.build_record(fields, block)
    rows = [good, gzip.compress(good), None, b"junk", good[:-60], warc.build_record([("WARC-Type", "request")], b"")]
    found = warc.derived_records(spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "n int, record binary"), keep=("n",)).collect()
    assert Counter(r.n for r in found) == {0: 2, 1: 2, 3: 1, 4: 1}
    assert all((r.problem is None) == (r.n < 2) for r in found)
    text, meta = (next(r for r in found if r.n == 0 and r.type == t) for t in ("conversion", "metadata"))
    assert text.content == "One two\ngo" and text.refers_to == meta.refers_to == "<urn:uuid:1>"
    assert {"title: A & B", "http-header-x-note: kept", "outlink: /x%20y"} <= set(meta.content.split("\r\n"))
    first, second = warc.split_records(bytes(text.record) + bytes(meta.record))
    _, headers, rest = warc.headers(first)
    assert dict(headers)["WARC-Source-Payload-Digest"] == warc.digest(page) and rest == b"One two\ngo\r\n\r\n"
    assert warc.headers(second)[0] == b"WARC/1.1"


def test_captured_bodies_as_sent():
    # Made-up responses whose bodies are chunked, compressed, both, or packed in a way that isn't known.
    page = b"<p>One</p><p>two three</p>" * 3

    def chunked(body: bytes) -> bytes:
        return b"".join(b"%x;x=1\r\n%s\r\n" % (len(body[k : k + 10]), body[k : k + 10]) for k in range(0, len(body), 10)) + b"0\r\n\r\n"

    def capture(http: bytes, body: bytes) -> bytes:
        fields = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:2>"), ("WARC-IP-Address", "192.0.2.1")]
        return warc.build_record(fields, b"HTTP/1.1 200 OK\r\n" + http + b"\r\n\r\n" + body)

    sent, packed = b"Transfer-Encoding: chunked", b"Content-Encoding: gzip"
    for http, body in ((b"A: b", page), (sent, chunked(page)), (sent, page), (packed, gzip.compress(page)),
                       (sent + b"\r\n" + packed, chunked(gzip.compress(page)))):
        text, meta = warc.derive(capture(http, body))
        assert text["content"] == "\n".join(["One", "two three"] * 3)
        assert "source-warc-ip-address: 192.0.2.1" in meta["content"].split("\r\n")
        for one, other in ((text, meta), (meta, text)):
            assert dict(warc.headers(gzip.decompress(one["record"]))[1])["WARC-Derived-With"] == other["record_id"]
    for http, body in ((b"Content-Encoding: br", page), (sent, chunked(page)[:-20])):
        with pytest.raises(ValueError):
            warc.derive(capture(http, body))


def test_words_encode_as_the_tokenizer_encodes_the_whole_text():
    with open(packing.tokenizer_path(), "rb") as file:
        data = file.read()
    packing.check_tokenizer(data)
    encoder = packing.Tokenizer.from_str(data.decode())
    text = "Plain words, then: it's 3.5% of A-B!? été ÉTÉ 東京 x y don't... <|endoftext|> ?! 'tis K"
    words = [w.decode() for w in text.encode().lower().split()]
    ids, sizes = packing.encode_words(encoder, words)
    assert ids.tolist() == encoder.encode(text, add_special_tokens=False).ids
    assert sizes.tolist() == [len(encoder.encode(w, add_special_tokens=False).ids) for w in words]
    assert [x.tolist() for x in packing.encode_words(encoder, [])] == [[], []]


def test_packing_encodes_each_text_once(spark, monkeypatch):
    with open(packing.tokenizer_path(), "rb") as file:
        data = file.read()
    # Made-up texts: endings, accents, a special token as written and not, and white space around.
    texts = [None, "", " One, one. ÉTÉ!! été $$$\n", "a-. it's. <|endoftext|> <|ENDOFTEXT|> 3.5% x÷. Йод?", "word " * 2100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plans, saved = [], packing.saved
    monkeypatch.setattr(packing, "saved", lambda df, name: (plans.append(df._jdf.queryExecution().optimizedPlan().toString()), saved(df, name))[1])
    found = packing.packed(docs, data).orderBy("doc_id", "piece").collect()
    assert plans[0].count("ArrowEvalPython") == 1
    encoder, want = packing.Tokenizer.from_str(data.decode()), []
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, packing.END]
        for piece, a in enumerate(range(0, len(ids), packing.LENGTH)):
            part = np.array(ids[a : a + packing.LENGTH], "<u4")
            want.append((i, piece, a, len(part), zlib.crc32(part)))
    assert [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found] == want
