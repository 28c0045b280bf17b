"""Derivatives of web captures: linked metadata and plain-text records from WARC responses.

Each response record gives two records that name it in ``WARC-Refers-To`` and carry
its target, date and digests: a ``conversion`` with the page's text, and a
``metadata`` record with the response's own WARC and HTTP headers, title and outgoing
links.  The two name each other in ``WARC-Derived-With``.  Their ids follow from the
response's id, so a second run gives the same records.

Bodies sent in chunks are joined and compressed ones unpacked first.  An encoding other
than gzip and deflate is reported as a problem.

A record may be plain or one gzip member.  ``record`` holds the new record as one
gzip member; a WARC file is any number of these, one after the other.  Records of
other types, and nulls, give nothing.  A response that can't be read gives one row
with the reason in ``problem``, so that none is lost silently.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
DERIVED = (
    "struct<record_id: string, type: string, refers_to: string, target_uri: string, date: string, content_type: string, "
    "source_digest: string, block_digest: string, content: string, record: binary, problem: string>"
)
_SCHEMA = pa.struct([(name, pa.binary() if name == "record" else pa.string()) for name in re.findall(r"(\w+):", DERIVED)])
_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|head)\b.*?</\1\s*>", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|blockquote|pre|hr|td|th)\b[^>]*>", re.I)
_TAG = re.compile(r"<[^>]*>")
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def headers(block: bytes) -> tuple[bytes, list[tuple[str, str]], bytes]:
    """First line, header fields in order, and what follows the empty line."""
    top, gap, rest = block.partition(b"\r\n\r\n")
    if not gap:
        raise ValueError("no end of headers")
    first, *lines = re.sub(rb"\r\n[ \t]+", b" ", top).split(b"\r\n")
    fields = [line.decode("utf-8", "replace").partition(":") for line in lines]
    return first, [(name.strip(), value.strip()) for name, _, value in fields], rest


def build_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """A whole record: version, header fields, length and block."""
    lines = [VERSION, *(f"{n}: {v}".encode() for n, v in fields), b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def joined_chunks(body: bytes) -> bytes:
    """A body without its chunk sizes; one that holds none, as some crawlers store it, stays as it is."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        end = size.end() + int(size[1], 16)
        if end == size.end():
            return b"".join(parts)
        if body[end : end + 2] != b"\r\n":
            break
        parts.append(body[size.end() : end])
        at = end + 2
    if parts:
        raise ValueError("a chunk of the body is cut off")
    return body


def unpacked(body: bytes, encodings: str) -> bytes:
    """A body after undoing its content encodings, the last one first."""
    for name in reversed([e.strip().lower() for e in encodings.split(",")]):
        if name in ("gzip", "x-gzip", "deflate"):
            body = zlib.decompress(body, 47)
        elif name not in ("", "identity"):
            raise ValueError(f"content encoding {name} can't be undone")
    return body


def page_text(page: str) -> str:
    """A page's visible text, one line per block element."""
    text = _TAG.sub(" ", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def derive(data: bytes) -> list[dict[str, str | bytes | None]]:
    """The derivative records of one WARC record."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    first, fields, rest = headers(data)
    source = {name.lower(): value for name, value in fields}
    if not first.startswith(b"WARC/"):
        raise ValueError("no WARC record")
    if source.get("warc-type") != "response":
        return []
    length = int(source["content-length"])
    if len(rest) < length:
        raise ValueError("the block is cut off")
    status, http, body = headers(rest[:length])
    seen = {name.lower(): value for name, value in http}
    if "chunked" in seen.get("transfer-encoding", "").lower():
        body = joined_chunks(body)
    payload = unpacked(body, seen.get("content-encoding", ""))
    charset = re.search(r"charset=[\"']?([\w-]+)", seen.get("content-type", ""), re.I)
    try:
        page = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    title = _TITLE.search(page)
    links = dict.fromkeys(html.unescape(next(filter(None, m.groups()), "")).strip() for m in _LINK.finditer(page))
    facts = [(f"source-{name.lower()}", value) for name, value in fields]
    facts += [("http-status", status.decode("utf-8", "replace")), *((f"http-header-{n.lower()}", v) for n, v in http)]
    facts += [("title", " ".join(html.unescape(title[1]).split()))] if title else []
    facts += [("outlink", re.sub(r"\s+", "%20", link)) for link in links if link]
    identity, origin = source["warc-record-id"], source.get("warc-payload-digest") or digest(body)
    names = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {identity}')}>" for kind in ("conversion", "metadata")}
    out: list[dict[str, str | bytes | None]] = []
    for kind, content_type, content in (
        ("conversion", "text/plain;charset=utf-8", page_text(page)),
        ("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in facts)),
    ):
        block = content.encode("utf-8", "replace")
        name, other = names[kind], names["metadata" if kind == "conversion" else "conversion"]
        new = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", identity), ("WARC-Derived-With", other), ("WARC-Date", source.get("warc-date", "")),
               ("WARC-Target-URI", source.get("warc-target-uri", "")), ("WARC-Source-Payload-Digest", origin),
               ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type)]
        out.append({
            "record_id": name, "type": kind, "refers_to": identity, "target_uri": source.get("warc-target-uri"),
            "date": source.get("warc-date"), "content_type": content_type, "source_digest": origin,
            "block_digest": digest(block), "content": content, "record": gzip.compress(build_record(new, block), 6, mtime=0),
        })
    return out


def _derived(records: pa.Array) -> pa.Array:
    out = []
    for data in records.to_pylist():
        try:
            out.append(derive(data) if data else [])
        except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
            out.append([{"problem": f"{type(error).__name__}: {error}"}])
    return pa.array(out, pa.list_(_SCHEMA))


_derived.__annotations__ = {"records": pa.Array, "return": pa.Array}


def derivatives(record: str | Column) -> Column:
    """Array of the derivative records of a binary column of WARC records."""
    return F.arrow_udf(_derived, f"array<{DERIVED}>")(record)


def derived_records(records: DataFrame, record: str = "record", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per derivative record, after the columns named in ``keep``."""
    return records.select(*keep, F.inline(derivatives(record)))


def split_records(data: bytes) -> Iterator[bytes]:
    """The records of a WARC file made of gzip members, each unpacked."""
    while data:
        member = zlib.decompressobj(31)
        yield member.decompress(data)
        data = member.unused_data
