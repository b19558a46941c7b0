r"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

Kinds: ``email``, ``ip``, ``card`` (Luhn), ``phone`` and ``iban`` (mod-97). A span of the
first four kinds stays whatever its context; its score only says how sure it is. An
account number needs its checksum and a score of at least one half, which it reaches
only with a word about banking close by: many codes look like one and pass by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import free_name, map_texts

KINDS = ("email", "ip", "card", "phone", "iban")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

# Words near a span that make it likelier, and how far from the span they are looked for.
CONTEXT_CHARS = 40
CONTEXT = {
    "email": ("mail", "contact", "correo", "kontakt", "courriel"),
    "ip": ("ip", "host", "server", "address", "login"),
    "card": ("card", "credit", "visa", "payment", "tarjeta", "karte", "carte"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "llame", "anruf"),
    "iban": ("iban", "account", "bank", "transfer", "konto", "cuenta", "compte"),
}
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.4}
CONTEXT_SCORE = 0.25


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, tried only where an ``@`` is."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1, start):
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            end = found.end()
            yield found.span()
        at = text.find("@", max(at + 1, end))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        account = m[0].replace(" ", "")
        if 15 <= len(account) <= 34 and passes_mod97(account):
            yield "iban", *m.span()


def spans_of(text: str) -> list[dict]:
    """All confirmed spans, by kind, then start, with a score between 0 and 1."""
    found = []
    for kind, start, end in _proposed(text):
        near = (text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]).lower()
        words = set(re.findall(r"[^\W\d_]+", near))
        score = BASE_SCORE[kind] + CONTEXT_SCORE * any(w in words for w in CONTEXT[kind])
        if kind != "iban" or score >= 0.5:
            found.append({"kind": kind, "start": start, "end": end, "score": min(1.0, score)})
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``spans``: kind, start, end (code points, end exclusive), score.

    Every row of ``docs`` gives one row. A null or empty text has no spans. Texts are
    searched whole, in one pass over each row, with no shuffle.
    """
    kind = "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    return map_texts(docs, lambda texts: ([spans_of(t) for t in texts],), kind)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets."""
    def clean(texts: list[str]) -> tuple[list[str]]:
        out = []
        for text in texts:
            parts, end = [], 0
            for span in sorted(spans_of(text), key=lambda s: (s["start"], -s["end"])):
                if span["end"] > end:
                    parts += [text[end:max(end, span["start"])], f"<{span['kind']}>" * (span["start"] >= end)]
                    end = span["end"]
            out.append("".join(parts) + text[end:])
        return (out,)

    others, original = [c for c in docs.columns if c != "text"], free_name(docs, "original")
    return map_texts(docs.withColumnRenamed("text", original), clean, "text string", others, original).select(docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each main kind, a digest of those spans, all spans as text, and their scores."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = {f"n_{kind}": F.size(of(kind)).cast("long") for kind in KINDS[:4]}
    return find_personal_data(docs).withColumns(counts).select(
        "doc_id", *counts,
        F.sha2(listed(of(*KINDS[:4])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.array_join(F.transform("spans", lambda s: F.format_number(s["score"], 2)), ",").alias("scores"))
