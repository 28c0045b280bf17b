"""Alignment of two tokenizers: which tokens of one stand for which of the other.

Both tokenizers cut the same bytes.  Places where both end a token part a text
into groups, the smallest runs of tokens that cover the same bytes; the last
tokens of a group are linked.  How often two ids are linked in a whole corpus
tells which id of one vocabulary is the usual counterpart of one of the other.

The texts' units (see :mod:`lanewise.llm.text_units`) are aligned as Arrow
tables, each distinct unit once: lists of ids are flattened with the indices of
their parents, running sums of token sizes within each parent give the ends, and
a hash join on parent and end finds the shared ones.  Links are counted by a
grouped count in every task; Spark adds up the counts.

The first tokenizer is a byte-level one, the second a SentencePiece model that
puts a space before each text; both take the text with that space.  A text that is
null, empty or changed by either tokenizer has no tokens.  Special tokens are
plain text.  Rows may repeat; each counts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lanewise.llm.tables import saved
from lanewise.llm.text_units import spaced_units
from lanewise.llm.words import WordValues, chunks, free_name, per_worker, sums

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pairs that hold at least one of so many links are common; there are at most as many, so they can be broadcast.
COMMON = 200_000
_LINKS = "array<struct<a:int,b:int>>"
_CHUNK = 500_000


def byte_tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it shows, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        names_a = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = pa.array([bytes(letters[c] for c in n) if all(c in letters for c in n) else n.encode() for n in names_a],
                                pa.binary())
        names_b = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in n.lstrip("▁") for n in names_b):
            raise ValueError("the SentencePiece model must not join what stands before and after a space")
        self.space = self.b.piece_to_id("▁")
        self.bytes_b = pa.array([bytes([int(n[3:-1], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode()
                                 for i, n in enumerate(names_b)], pa.binary())
        self.digits = pa.array(map(str, range(max(len(names_a), len(names_b)))))

    def tokens(self, units: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of each unit and the space before it, by both tokenizers."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + u for u in units], add_special_tokens=False)]
        # An empty unit is a space of its own, but an empty text for the library.
        b = [ids or [self.space] for ids in self.b.encode(units, num_threads=1)]
        return _lists(a), _lists(b)


def _lists(rows: list[list[int]]) -> pa.ListArray:
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    values = np.fromiter(chain.from_iterable(rows), np.int32, int(lengths.sum()))
    return pa.ListArray.from_arrays(_offsets(lengths), pa.array(values))


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())


def _joined(lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """The bytes of each list's tokens, one after the other."""
    tokens = token_bytes.take(lists.flatten())
    ends = pc.take(pa.array(np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1)), lists.offsets)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, ends.buffers()[1], tokens.buffers()[2]])


def _ends(lists: pa.ListArray, token_bytes: pa.Array, name: str) -> pa.Table:
    """Parent, end in bytes within it, and place of every token."""
    parent = pc.list_parent_indices(lists)
    sizes = pc.binary_length(token_bytes.take(lists.flatten())).cast(pa.int64())
    total = pc.cumulative_sum(sizes)
    before = pc.subtract(total, sizes).take(lists.offsets.slice(0, len(lists)).filter(pc.greater(pc.list_value_length(lists), 0)))
    filled = pc.cumulative_sum(pc.greater(pc.list_value_length(lists), 0).cast(pa.int64()))
    start = before.take(pc.subtract(filled.take(parent), 1))
    return pa.table({"parent": parent, "end": pc.subtract(total, start), name: pa.array(np.arange(len(total)))})


def align(pair: TokenizerPair, units: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each unit: its groups as text, the linked ids of both, and whether it is unchanged with both token counts."""
    a, b = pair.tokens(units)
    expected = pa.array([(" " + u).encode("utf-8", "surrogatepass") for u in units], pa.binary())
    same = pc.and_(pc.equal(_joined(a, pair.bytes_a), expected), pc.equal(_joined(b, pair.bytes_b), expected))
    a, b = (x.take(pc.if_else(same, pa.array(np.arange(len(x))), None)) for x in (a, b))
    a, b = (pa.ListArray.from_arrays(_offsets(pc.fill_null(pc.list_value_length(x), 0).to_numpy()), x.flatten()) for x in (a, b))
    met = _ends(a, pair.bytes_a, "a").join(_ends(b, pair.bytes_b, "b"), ["parent", "end"], join_type="inner", use_threads=False)
    met = met.sort_by("a").combine_chunks()
    sides = []
    for side, ids in (("a", a.flatten()), ("b", b.flatten())):
        last = met[side].to_numpy()
        groups = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], last + 1]), pa.int32()), pair.digits.take(ids))
        sides.append((ids.take(pa.array(last)).to_numpy(), pc.binary_join(groups, ",")))
    per_unit = np.bincount(met["parent"].to_numpy(), minlength=len(units))
    text = pc.binary_join(pa.ListArray.from_arrays(_offsets(per_unit), pc.binary_join_element_wise(sides[0][1], sides[1][1], "|")), ";")
    # Each unit's text begins with the sign that parts it from the one before.
    text = pc.binary_join_element_wise("", text, ";")
    counts = np.stack([same.to_numpy(zero_copy_only=False), pc.list_value_length(a).to_numpy(), pc.list_value_length(b).to_numpy()], 1)
    return [(np.frombuffer(text.buffers()[2] or b"", np.uint8), pc.binary_length(text).to_numpy()),
            (sides[0][0], per_unit), (sides[1][0], per_unit), (counts.ravel(), np.full(len(units), 3))]


def aligned(byte_level: bytes, pieces: bytes, text: str | Column = "text") -> Column:
    """Struct of ``n_a``, ``n_b``, ``groups`` and ``links`` for each text.

    ``groups`` is like ``a1,a2|b1;a3|b2,b3`` with the ids of both tokenizers; ``links`` has the last ids of each group.
    """

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = str((zlib.crc32(byte_level), zlib.crc32(pieces)))
        pair = per_worker("tokenizer pair", key, lambda: TokenizerPair(byte_level, pieces))
        known = per_worker("aligned units", key, lambda: WordValues(None, [np.uint8, np.int32, np.int32, np.int32], limit=32_000_000, batch=5_000))
        known.find = lambda units: align(pair, units)
        for column in columns:
            for texts in chunks(column, _CHUNK):
                numbers, lengths = known.numbers([spaced_units(t) if t else [] for t in texts])
                groups, last_a, last_b, counts = known.values
                changed = counts.take(numbers).reshape(-1, 3)[:, 0] == 0
                whole = sums(changed, lengths) == 0
                numbers, lengths = numbers[np.repeat(whole, lengths)], np.where(whole, lengths, 0)
                n = counts.take(numbers).reshape(-1, 3)
                written = _offsets(sums(groups.lengths[numbers], lengths))
                text = pa.StringArray.from_buffers(len(texts), written.buffers()[1], pa.py_buffer(groups.take(numbers)))
                links = pa.StructArray.from_arrays([pa.array(v.take(numbers)) for v in (last_a, last_b)], ["a", "b"])
                yield pa.StructArray.from_arrays([
                    pa.array(sums(n[:, 1], lengths)), pa.array(sums(n[:, 2], lengths)), pc.utf8_slice_codeunits(text, 1),
                    pa.ListArray.from_arrays(_offsets(sums(last_a.lengths[numbers], lengths)), links),
                ], ["n_a", "n_b", "groups", "links"])

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, f"struct<n_a:bigint,n_b:bigint,groups:string,links:{_LINKS}>")(F.col(text) if isinstance(text, str) else text)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in this task's rows; parts are sent on when they have grown long."""
    held = None
    for batch in batches:
        a, b = batch.column(0).flatten().flatten()
        found = pa.table({"a": a, "b": b, "n": pa.array(np.ones(len(a), np.int64))})
        held = found if held is None else pa.concat_tables([held, found])
        held = held.group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["a", "b", "n"])
        if len(held) > 1_000_000:
            yield from held.to_batches()
            held = None
    if held is not None:
        yield from held.to_batches()


def link_counts(links: DataFrame) -> DataFrame:
    """``a, b, n, best`` for each linked pair of ids in the column ``links``: how often, and whether no ``a`` has more for this ``b``."""
    counts = links.select("links").where("links is not null").mapInArrow(_partial_counts, "a int, b int, n bigint")
    counts = saved(counts.groupBy("a", "b").agg(F.sum("n").alias("n")), "link-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_support(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """``docs`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``, by the links' counts in all rows.

    Pairs with at least one in ``common`` of all links are looked up from a broadcast table of at most that many rows.  So
    no pair that is left to the shuffled join can fill a task.
    """
    row = free_name(docs, "row")
    docs = saved(docs.withColumn(row, F.monotonically_increasing_id()), "aligned")
    counts = saved(link_counts(docs), "link-support")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0]
    often = F.col("n") * common >= total
    links = docs.select(F.col(row).alias("row"), F.explode("links").alias("link")).select("row", "link.a", "link.b")
    looked = links.join(F.broadcast(counts.where(often)), ["a", "b"], "left")
    rare = looked.where("n is null").select("row", "a", "b").join(counts.where(~often), ["a", "b"])
    found = looked.where("n is not null").select("row", "n", "best").unionByName(rare.select("row", "n", "best"))
    support = found.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    # The links themselves stay out of the shuffle.
    docs = docs.withColumn("n_links", F.size("links").cast("bigint")).drop("links")
    joined = docs.join(support, docs[row] == support["row"], "left")
    return joined.select(*(docs[c] for c in docs.columns if c != row),
                         *(F.coalesce(support[c], F.lit(0)).alias(c) for c in ("n_best", "count_sum")))
