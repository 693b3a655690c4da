"""Personal data in whole texts: patterns propose spans, checksums confirm them, context scores them.

E-mail and IP addresses, payment cards (Luhn) and phone numbers count by their form alone. Bank
accounts (IBAN, mod-97) and national numbers look like ordinary codes, so they also need a score
of at least ``MIN_SCORE``, which nearby words such as "account" or "social security" raise.

RE2, which takes linear time, first tells which texts can hold a kind at all; only those are searched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from strata.llm.text import map_texts, text_slices

MIN_SCORE = 0.7
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account number without blanks passes the checksum of ISO 13616."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and domain; walking back from each @ keeps the time linear."""
    free = 0
    for domain in re.finditer(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        start = domain.start()
        while start > free and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        if start < domain.start():
            free = domain.end()
            yield start, free


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


# Characters of a bank account number, by the country code it starts with (the ISO 13616 registry).
IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in """
AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18
FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20
LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24
SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30""".split()}
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b))")


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts, which end where their country's length says: a word after them may look like a part of them."""
    for found in _IBAN.finditer(text):
        start, end = found.span(1)
        if length := IBAN_LENGTHS.get(text[start:start + 2]):
            account = re.compile(rf"(?:[A-Z0-9] ?){{{length - 1}}}[A-Z0-9]\b").match(text, start, end)
            if not account:
                continue
            end = account.end()
        yield start, end


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``hint`` is an RE2 pattern that every text with a span matches."""

    name: str
    hint: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float = 0.9
    context: str = ""


KINDS = (
    Kind("email", r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z0-9-]", _emails, lambda s: True, context="mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", _matches(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
         lambda s: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split(".")), context="ip|host|server|address"),
    Kind("card", r"[0-9]([ -]?[0-9]){13}", _matches(r"[0-9]([\x20-]?[0-9])+"),
         lambda s: 14 <= len(_digits(s)) <= 19 and luhn(_digits(s)), context="card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _matches(r"\+[0-9][\x20().0-9-]+[0-9]"),
         lambda s: 10 <= len(_digits(s)) <= 15, context="phone|call|tel|mobile"),
    Kind("iban", r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", _ibans,
         lambda s: 15 <= len(s.replace(" ", "")) <= 34 and mod97(s.replace(" ", "")), 0.8, "iban|account|bank|konto"),
    Kind("national_id", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
         lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000", 0.4,
         "ssn|social security|tax id|national"),
)
BASE_KINDS = ("email", "ip", "card", "phone")  # kept at any score


def find_spans(texts: pa.Array, kinds: tuple[Kind, ...] = KINDS) -> dict[int, list[tuple[int, int, str, float]]]:
    """Spans by text index, each (start, end, kind, score) in code points, sorted by start and order of kinds."""
    found: dict[int, list[tuple[int, int, int, str, float]]] = {}
    for order, kind in enumerate(kinds):
        nearby = re.compile(rf"\b(?:{kind.context})", re.IGNORECASE)
        for i in np.flatnonzero(pc.match_substring_regex(texts, kind.hint).to_numpy(zero_copy_only=False)).tolist():
            text = texts[i].as_py()
            for start, end in kind.propose(text):
                if kind.valid(text[start:end]):
                    around = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS]
                    score = min(1.0, kind.score + (0.4 if nearby.search(around) else 0.0))
                    if kind.name in BASE_KINDS or score >= MIN_SCORE:
                        found.setdefault(i, []).append((start, order, end, kind.name, score))
    return {i: [(start, end, name, score) for start, _, end, name, score in sorted(spans)] for i, spans in found.items()}


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document.

    One row per input row: doc_id; n_email, n_ip, n_card and n_phone; base_sha256 over the spans of
    these four kinds; spans, all of them as ``kind:start:end`` joined by commas, in code points with
    the end exclusive; and scores, one for each span. NULL and empty texts have no spans.
    """
    written = lambda spans: ",".join(f"{name}:{start}:{end}" for start, end, name, _ in spans)

    def report(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = find_spans(batch.column("text"))
        spans = [found.get(i, []) for i in range(batch.num_rows)]
        base = [[s for s in own if s[2] in BASE_KINDS] for own in spans]
        columns = [batch.column("doc_id"), *(pa.array([sum(s[2] == kind for s in own) for own in base], pa.int64()) for kind in BASE_KINDS),
                   pa.array([hashlib.sha256(written(own).encode()).hexdigest() for own in base]),
                   pa.array([written(own) for own in spans]), pa.array([[s[3] for s in own] for own in spans], pa.list_(pa.float64()))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans", "scores"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, f"doc_id {id_type}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                           "spans string, scores array<double>", report)


def mask_spans(text: str, spans: list[tuple[int, int, str, float]]) -> str:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; of overlapping spans, the first names the place."""
    parts, done = [], 0
    for start, end, name, _ in spans:
        if start >= done:
            parts += [text[done:start], f"<{name.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; ``n_chars``, where present, follows the new text."""

    def mask(batches):
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text")
                found = find_spans(pc.fill_null(texts, ""))
                if found:
                    new = texts.to_pylist()
                    for i, spans in found.items():
                        new[i] = mask_spans(new[i], spans)
                    place = part.schema.get_field_index("text")
                    part = part.set_column(place, part.schema.field(place), pa.array(new, texts.type))
                    place = part.schema.get_field_index("n_chars")
                    if place >= 0:
                        length = pc.utf8_length(part.column("text"))
                        changed = pa.array(np.isin(np.arange(part.num_rows), list(found)))
                        part = part.set_column(place, part.schema.field(place), pc.if_else(
                            changed, length.cast(part.column(place).type), part.column(place)))
                yield part

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of the documents table."""
    return personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
