"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Each measure is a column expression over a text's words and lines; each rule
keeps a measure between two limits.  :func:`quality` puts all of them into one
projection, so the table is read once and nothing is shuffled or leaves the JVM.

The limits suit European prose.  Pass other rules for other material.  A text
that is null or has no word measures 0 everywhere and fails.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Frequent function words of English, German, French and Spanish.  They count in lower case only,
#: so that a text all in capitals has none.
STOP_WORDS = (
    "the be to of and that have with for in is it was on at by from this are as or an "
    "der die das und von den mit für auf ist zu des ein "
    "le la les de et un une des que pour dans est par au "
    "el los las y que en del con por para se su"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``numerator / denominator`` lies between ``least`` and ``most``."""

    name: str
    numerator: str
    denominator: str
    least: float = 0.0
    most: float = float("inf")


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbols_per_word", "n_symbols", "n_words", most=0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", least=0.02),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", most=0.5),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more.

    Windows are compared by hash.  Where all differ, which is quick to see, the count
    is 0.  Else each hash gives up its top bits, just as many as the window's place
    needs, so that plain numbers sort equal windows side by side; a place found
    covers three words, less what the next one covers as well.
    """
    count = F.size(words) - 2

    def covered(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))
        places = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        packed = F.sort_array(
            F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long")))
        )

        def equal(rows: Column) -> Column:
            pairs = F.zip_with(rows, F.slice(rows, 2, F.size(rows)), lambda a, b: F.when(
                F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0,
                F.array(a.bitwiseAND(places), b.bitwiseAND(places)),
            ))
            return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda x: x.isNotNull()))))

        def total(at: Column) -> Column:
            steps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda s, x: s + x)

        return _with(_with(packed, equal), total)

    def from_hashes(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(covered(hashes))

    windows = F.transform(
        F.sequence(F.lit(1), count),
        lambda i: F.xxhash64(F.element_at(words, i), F.element_at(words, i + 1), F.element_at(words, i + 2)),
    )
    return F.when(count < 2, F.lit(0)).otherwise(_with(windows, from_hashes))


def measures(text: Column) -> Column:
    """Struct of a text's counts: words, their characters, symbols, stop words, lines and repeats."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    stop = sorted(set(STOP_WORDS))
    return _with(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.size(F.filter(w, lambda x: x.isin(stop))).cast("long").alias("n_stop_words"),
        _with(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )).alias("lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))


def passes(measured: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether the measures keep all limits of the table."""
    def of(name: str) -> Column:
        return measured["lines"][name] if name in ("n_lines", "n_dup_lines") else measured[name]

    verdict = F.lit(True)
    for rule in rules:
        ratio = of(rule.numerator) / F.greatest(of(rule.denominator), F.lit(1))
        verdict = verdict & (ratio >= rule.least) & (ratio <= rule.most)
    return verdict


def base_failed(measured: Column) -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (measured["n_words"] < LEAST_WORDS) | (
        100 * measured["n_repeat_words"] > MOST_REPEATED_PERCENT * measured["n_words"]
    )


def quality(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its measures, ``base_failed``, and ``kept`` by the table of rules."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), measures(F.col(text)).alias("m"))
    return rows.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.lines.n_dup_lines", "m.n_repeat_words",
        "m.n_stop_words", "m.lines.n_lines",
        base_failed(F.col("m")).alias("base_failed"),
        (~base_failed(F.col("m")) & passes(F.col("m"), rules)).alias("kept"),
    )
