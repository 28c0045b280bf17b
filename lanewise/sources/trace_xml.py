"""Flat vehicle records from the simulator's XML trace documents.

A document is one ``<fcd-export>`` (positions) or ``<emission-export>``
(emissions): ``<timestep time="...">`` elements holding ``<vehicle .../>``
elements whose attributes are the record's fields.  Flattening gives one row
per vehicle element with the enclosing time, each attribute ``a`` as column
``vehicle_<a>``.  Numeric attributes become doubles when they hold a decimal
number and null otherwise; text attributes are kept as they are.  Empty
timesteps give no row.  A document that is not well-formed XML gives no row
at all and is listed by :func:`rejected_documents`.

A strict XML parser reads each document once, inside the executors.  Its vehicles
wait in columnar blocks until its end proves it well-formed, so a task's memory holds
one document and its records.  Names and text are taken exactly as written.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.sources.tables import read_table

# Vehicle attributes of both exports, with their types, in output order.
VEHICLE_ATTRIBUTES = [
    ("id", "string"),
    ("x", "double"),
    ("y", "double"),
    ("angle", "double"),
    ("type", "string"),
    ("speed", "double"),
    ("pos", "double"),
    ("lane", "string"),
    ("slope", "double"),
    ("eclass", "string"),
    ("CO2", "double"),
    ("CO", "double"),
    ("HC", "double"),
    ("NOx", "double"),
    ("PMx", "double"),
    ("fuel", "double"),
    ("electricity", "double"),
    ("noise", "double"),
    ("route", "string"),
    ("waiting", "double"),
]

_NAMES = [name for name, _ in VEHICLE_ATTRIBUTES]

# A decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

BLOCK_CHARS = 1_000_000

FLAT_COLUMNS = ["file_name", "kind", "timestep_time"] + [f"vehicle_{a}" for a, _ in VEHICLE_ATTRIBUTES]


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def vehicles(xml: str) -> Iterator[list[tuple]]:
    """The time and attributes of every vehicle element inside a timestep, in blocks.

    Raises ``expat.ExpatError`` where the text stops being well-formed, at its end at the latest.
    """
    times, found = [], []

    def opened(name: str, attributes: dict) -> None:
        if name == "timestep":
            times.append(attributes.get("time"))
        elif name == "vehicle" and times:
            found.append((times[-1], *map(attributes.get, _NAMES)))

    def closed(name: str) -> None:
        if name == "timestep":
            times.pop()

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = opened, closed
    for at in range(0, len(xml), BLOCK_CHARS):
        parser.Parse(xml[at : at + BLOCK_CHARS], False)
        if found:
            yield found.copy()
            found.clear()
    parser.Parse("", True)


def parsed_documents(docs: DataFrame, keep=("file_name", "kind"), xml_col: str = "xml") -> DataFrame:
    """Every vehicle element of the well-formed documents as raw text, and one row per other document.

    ``rejected`` tells them apart; :func:`records_of` and :func:`rejects_of` split the result.
    """
    fields = [f"k{i} {docs.schema[k].dataType.simpleString()}" for i, k in enumerate(keep)]
    fields += [f"v{i} string" for i in range(len(_NAMES) + 1)] + ["rejected boolean"]
    names = [f.split()[0] for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                *kept, xml = (column[row] for column in batch.columns)
                try:
                    blocks = [[pa.array(c, pa.string()) for c in zip(*block)] for block in vehicles(xml.as_py() or "")]
                    rejected = False
                except expat.ExpatError:
                    blocks, rejected = [[pa.nulls(1, pa.string())] * (len(_NAMES) + 1)], True
                for block in blocks:
                    size = len(block[0])
                    columns = [pa.repeat(k, size) for k in kept] + block + [pa.repeat(pa.scalar(rejected), size)]
                    yield pa.record_batch(columns, names)

    rows = docs.select(*keep, xml_col).mapInArrow(run, ", ".join(fields))
    return rows.withColumnsRenamed({f"k{i}": k for i, k in enumerate(keep)})


def records_of(parsed: DataFrame, keep=("file_name", "kind")) -> DataFrame:
    """The typed vehicle records among parsed documents."""
    out = [F.col(k) for k in keep] + [_number(F.col("v0")).alias("timestep_time")]
    for i, (a, t) in enumerate(VEHICLE_ATTRIBUTES, 1):
        raw = F.col(f"v{i}")
        out.append((raw if t == "string" else _number(raw)).alias(f"vehicle_{a}"))
    return parsed.filter(~F.col("rejected")).select(*out)


def rejects_of(parsed: DataFrame, keep=("file_name", "kind")) -> DataFrame:
    """The documents that are not well-formed XML, with reason ``not_well_formed``."""
    return parsed.filter("rejected").select(*keep, F.lit("not_well_formed").alias("reason"))


def flatten(docs: DataFrame, keep=("file_name", "kind"), xml_col: str = "xml") -> DataFrame:
    """One row per vehicle element of every well-formed document."""
    return records_of(parsed_documents(docs, keep, xml_col), keep)


def rejected_documents(docs: DataFrame, keep=("file_name", "kind"), xml_col: str = "xml") -> DataFrame:
    """Documents that are not well-formed XML, with reason ``not_well_formed``."""
    return rejects_of(parsed_documents(docs, keep, xml_col), keep)


def trace_xml_records(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    """Flattened records of the ``trace_xml`` table, optionally of one kind only."""
    docs = read_table(spark, data_dir, "trace_xml")
    if kind is not None:
        docs = docs.filter(F.col("kind") == kind)
    return flatten(docs)
