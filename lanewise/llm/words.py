"""Words of a text, and tables that work out each distinct word once per worker.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts arrive as UTF-8 bytes (a string column cast to
binary), so splitting and lower-casing A-Z need no decoding.

Most words of a corpus are repeats.  :class:`WordTable` numbers the distinct
ones, so that an operator does its costly work per distinct word and handles a
text as an array of numbers.  :class:`WordValues` adds what was worked out for
each word.  Tables live as long as the Python worker; once one takes ``limit``
bytes it starts anew, or with the words of the latest texts, which bounds its
memory and changes no result.
"""

from __future__ import annotations

import ctypes
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_BYTES = 64_000_000
CHUNK_BYTES = 2_000_000
#: What a dictionary takes for a word besides its bytes.
_ENTRY_BYTES = 120

#: A worker that reads no text for this long gives its tables up.
IDLE_SECONDS = 5.0

_kept: dict[str, list] = {}
_lock = threading.RLock()
_last_use = 0.0
_watched = False


def _forget_when_idle() -> None:
    """Free the tables whenever the worker has been idle for a while: other workers may need the memory."""
    while True:
        time.sleep(IDLE_SECONDS / 5)
        with _lock:
            idle = bool(_kept) and time.monotonic() - _last_use >= IDLE_SECONDS
            if idle:
                _kept.clear()
        if idle:
            release()


def per_worker(name: str, key: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once per Python worker and ``key``; only the latest key of a name is kept.

    Workers outlive their tasks, so whatever the present task has not used makes room for a new entry, and an
    idle worker keeps nothing.
    """
    global _last_use, _watched
    context = TaskContext.get()
    task = context.taskAttemptId() if context else None
    with _lock:
        _last_use = time.monotonic()
        if name not in _kept or _kept[name][0] != key:
            for unused in [n for n, (_, _, last) in _kept.items() if last != task or n == name]:
                del _kept[unused]
            if not _watched:
                threading.Thread(target=_forget_when_idle, daemon=True).start()
                _watched = True
            _kept[name] = [key, make(), task]
            _last_use = time.monotonic()
        _kept[name][2] = task
        return _kept[name][1]


def release() -> None:
    """Hand memory that Arrow and the C library keep for later back to the system: idle workers share it with others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """An Arrow column's texts in order, in parts of about ``limit`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 64)
    global _last_use
    at = 0
    while at < len(texts):
        _last_use = time.monotonic()
        stop = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit)) + 1
        yield texts.slice(at, stop - at)
        at = stop
        release()


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[list]:
    """An Arrow column's texts in order, in lists of about ``limit`` bytes; a null text is empty."""
    empty = b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else ""
    for part in slices(texts, limit):
        yield [empty if t is None else t for t in part.to_pylist()]


def lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-case words of texts given as bytes, one text after the other, and how many each text has."""
    large = pa.types.is_large_binary(texts.type)
    texts = pc.fill_null(texts, b"").view(pa.large_string() if large else pa.string())
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, lengths = split.flatten(), pc.list_value_length(split).to_numpy().astype(np.int64)
    # White space around a text leaves empty words.
    real = pc.binary_length(words).to_numpy() > 0
    return words.view(pa.large_binary() if large else pa.binary()).filter(pa.array(real)), sums(real, lengths)


class WordTable(dict):
    """Numbers for words in order of first sight.  ``new`` holds those seen since ``take_new``."""

    def __init__(self, limit: int = TABLE_BYTES):
        super().__init__()
        self.limit = limit
        self.held = 0
        self.new: list = []

    def __missing__(self, word) -> int:
        number = self[word] = len(self)
        self.held += len(word) + _ENTRY_BYTES
        self.new.append(word)
        return number

    def numbers(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def take_new(self) -> list:
        new, self.new = self.new, []
        return new

    def full(self) -> bool:
        return self.held >= self.limit

    def keep(self, numbers: np.ndarray) -> None:
        """Forget all words but these, which are numbered anew in the order given."""
        words = np.fromiter(self, object, len(self))[numbers].tolist()
        self.clear()
        self.update(zip(words, range(len(words))))
        self.held = sum(map(len, words)) + _ENTRY_BYTES * len(words)


class Grown:
    """An array that grows at the end, with room to spare so that old values are seldom copied."""

    def __init__(self, dtype):
        self.room = np.empty(0, dtype)
        self.size = 0

    def extend(self, values: np.ndarray) -> None:
        size = self.size + len(values)
        if size > len(self.room):
            room = np.empty(size + size // 2, self.room.dtype)
            room[: self.size] = self.room[: self.size]
            self.room = room
        self.room[self.size : size] = values
        self.size = size

    def all(self) -> np.ndarray:
        return self.room[: self.size]


class Ragged:
    """Rows of different lengths in one flat array, grown at the end and read by row number."""

    def __init__(self, dtype):
        self._values, self._ends = Grown(dtype), Grown(np.int64)
        self._ends.extend(np.zeros(1, np.int64))

    @property
    def values(self) -> np.ndarray:
        return self._values.all()

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self._ends.all())

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self._ends.extend(np.cumsum(lengths) + self._values.size)
        self._values.extend(values)

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The values of these rows, one row after the other."""
        values, ends = self.values, self._ends.all()
        rows_ = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends * values.itemsize), pa.py_buffer(values)])
        data = rows_.take(pa.array(rows)).buffers()[2]
        return np.frombuffer(data, values.dtype) if data else values[:0]

    def only(self, rows: np.ndarray) -> Ragged:
        """These rows as a new table."""
        kept = Ragged(self.values.dtype)
        kept.extend(self.take(rows), self.lengths[rows])
        return kept


class WordValues:
    """Values of each distinct word: ``find`` works out those of new words, at most ``batch`` at a time.

    ``find`` returns (values, lengths) for each of ``dtypes``.  A full table keeps the words of the latest texts.
    """

    def __init__(self, find: Callable[[list], Iterable[tuple[np.ndarray, np.ndarray]]], dtypes: list,
                 limit: int = TABLE_BYTES, batch: int = 20_000):
        self.find, self.batch = find, batch
        self.table = WordTable(limit)
        self.values = [Ragged(d) for d in dtypes]
        self.latest = np.zeros(0, bool)

    def numbers(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers in ``values`` of all words of these texts, and how many each text has."""
        if self.table.full():
            rows = np.flatnonzero(self.latest)
            self.table.keep(rows)
            self.values = [v.only(rows) for v in self.values]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers = np.fromiter(map(self.table.__getitem__, chain.from_iterable(texts)), np.int64, int(lengths.sum()))
        new = self.table.take_new()
        for a in range(0, len(new), self.batch):
            for held, found in zip(self.values, self.find(new[a : a + self.batch])):
                held.extend(*found)
        self.latest = np.zeros(len(self.table), bool)
        self.latest[numbers] = True
        return numbers, lengths


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each run of ``lengths`` values."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def text_bytes(text: str | Column = "text") -> Column:
    """A string column as UTF-8 bytes, which Python splits without decoding."""
    return F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it, whatever the case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_bucket(doc_id: str | Column, buckets: int) -> Column:
    """A row's bucket for held-out splits: the CRC-32 of its id as text, modulo ``buckets``; a null id is in none."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(buckets))
