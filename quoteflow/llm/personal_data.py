"""Find e-mail and IP addresses, card and phone numbers in texts, also when disguised.

Plain identifiers are matched in the text as it stands.  A small transducer then
rewrites look-alike characters, spelled-out digits and at/dot disguises, keeping
for every character it writes the place it came from.  Identifiers that appear
only after rewriting are mapped back to that place in the original text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quoteflow.llm.tables import map_batches

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    start: int
    end: int
    kind: str
    disguised: bool = False


_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match cannot begin inside a run of digits, so the search need not try there.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[Span]:
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain and at > done:
            # The local part is the run of its characters that ends at the sign.
            begin = at
            while begin > done and text[begin - 1] in _LOCAL:
                begin -= 1
            if begin < at:
                out.append(Span(begin, domain.end(), "email"))
                done = domain.end()
        at = text.find("@", max(at + 1, done))
    return out


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by start and then by kind."""
    out = _emails(text)
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split(".")):
            out.append(Span(*match.span(), "ip"))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _NO_DIGIT.sub("", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                out.append(Span(*match.span(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
                out.append(Span(*match.span(), "phone"))
    return sorted(out, key=lambda s: (s.start, KINDS.index(s.kind)))


_DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
# Cyrillic and Greek letters that look like the Latin ones below them.
_LOOKALIKES = dict(zip("асеорхуіјѕԁһԛԝАВЕКМНОРСТХУІЈЅοαερν",
                       "aceopxyijsdhqwABEKMHOPCTXYIJSoaepv"))
# Without (?a:) the pattern would take letters such as the long s for their ASCII forms.
_WORD = f"(?a:{'|'.join(_DIGIT_WORDS)})"
_REWRITES = re.compile(
    r"(?P<at>\s*[(\[{<]\s*at\s*[)\]}>]\s*|(?<=\w)\s+at\s+(?=[\w-]+\s*(?:[(\[{<]\s*dot\s*[)\]}>]|\sdot\s)))"
    r"|(?P<dot>\s*[(\[{<]\s*dot\s*[)\]}>]\s*|(?<=\w)\s+dot\s+(?=\w))"
    rf"|(?P<digit>\b(?:{_WORD})\b(?:[\s-]+(?=(?:{_WORD})\b))?)"
    rf"|(?P<wide>[！-～])|(?P<alike>[{''.join(_LOOKALIKES)}])", re.IGNORECASE)
_DOT = re.compile(r"\bdot\b")
_AT = re.compile(r"[(\[{<]\s*at\s*[)\]}>]")
# A spelled digit counts only beside another digit, with nothing but what numbers may hold between them.
_SPELLED = re.compile(rf"[0-9][\s().-]*\b{_WORD}\b|\b{_WORD}\b[\s().-]*(?:[0-9]|{_WORD}\b)")
_UNUSUAL = re.compile(rf"[！-～{''.join(_LOOKALIKES)}]")


def normalised(text: str) -> tuple[str, list[int], list[int]]:
    """The rewritten text, and where each of its characters begins and ends in ``text``."""
    out, begins, ends, done = [], [], [], 0

    def write(piece, begin, end):
        out.append(piece)
        begins.append(begin)
        ends.append(end)

    for match in _REWRITES.finditer(text):
        for i in range(done, match.start()):
            write(text[i], i, i + 1)
        kind, piece = match.lastgroup, match[0]
        if kind == "digit":
            piece = str(_DIGIT_WORDS.index(re.match(r"\w+", piece)[0].lower()))
        elif kind in ("at", "dot"):
            piece = "@" if kind == "at" else "."
        else:
            piece = chr(ord(piece) - 0xFEE0) if kind == "wide" else _LOOKALIKES.get(piece, piece)
        write(piece, *match.span())
        done = match.end()
    for i in range(done, len(text)):
        write(text[i], i, i + 1)
    return "".join(out), begins, ends


def _maybe_disguised(text: str) -> bool:
    """Whether rewriting ``text`` could bring out an identifier."""
    if not text.isascii() and _UNUSUAL.search(text):
        return True
    lower = text.lower()
    if "dot" in lower and _DOT.search(lower):
        return True
    if _AT.search(lower):
        return True
    return any(word in lower for word in _DIGIT_WORDS) and bool(_SPELLED.search(lower))


def personal_spans(text: str) -> list[Span]:
    """All identifiers: the plain ones, and disguised ones that are not part of a plain one of their kind.

    A partly disguised identifier may thus overlap the plain span of its other part.
    """
    plain = plain_spans(text)
    if not _maybe_disguised(text):
        return plain
    rewritten, begins, ends = normalised(text)
    extra = []
    for span in plain_spans(rewritten):
        begin, end = begins[span.start], ends[span.end - 1]
        while text[end - 1].isspace():
            end -= 1
        if text[begin:end] != rewritten[span.start:span.end] and not any(
                p.kind == span.kind and p.start <= begin and end <= p.end for p in plain):
            extra.append(Span(begin, end, span.kind, True))
    return sorted([*plain, *extra], key=lambda s: (s.start, KINDS.index(s.kind)))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Identifiers in every whole text: ``id_col`` and ``spans``.

    ``spans`` is an array of ``start, end, kind, disguised`` in code points,
    by start and then by kind (email, ip, card, phone); it is empty for null
    and empty texts.  Spans may overlap.  Repeated rows get equal results;
    other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    item = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("disguised", pa.bool_())])

    def run(batch):
        found = [[s._asdict() for s in personal_spans(t)] if t else [] for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(item))], names=["id", "spans"])

    return map_batches(texts, run, f"id {kind}, spans array<struct<start:int,end:int,kind:string,disguised:boolean>>"
                       ).withColumnRenamed("id", id_col)


def masked(text: str) -> str:
    """``text`` with each identifier replaced by its kind in brackets."""
    out, done = [], 0
    for span in personal_spans(text):
        if span.start >= done:
            out += [text[done:span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def mask_personal_data(documents: DataFrame, row_col: str, text_col: str = "text") -> DataFrame:
    """``row_col`` as it is, and ``text_col`` with identifiers masked; null texts stay null."""
    rows = documents.select(F.col(row_col).alias("row"), F.col(text_col).alias("text"))

    def run(batch):
        texts = [masked(t) if t else t for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    schema = StructType([rows.schema["row"], StructField("text", StringType())])
    return map_batches(rows, run, schema).toDF(row_col, text_col)
