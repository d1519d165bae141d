"""Personal data in documents: addresses, numbers and accounts.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits next to each
other, link schemes and words such as "IBAN" or "account no". A small parser of
the anchor's kind then expands to both sides and validates what it finds. Text
without anchors is never looked at again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Kinds in the order in which spans that start together are listed. Base kinds
# follow fixed patterns; the others need a cue and are only reported outside base spans.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "account", "street")

# Digits become 0 and capitals small letters, so that few anchors cover all cases.
FOLD = bytes(48 if 48 <= c <= 57 else c + 32 if 65 <= c <= 90 else c for c in range(256))
ANCHORS = {
    "email": ("@",),
    "ip": ("0.0",),
    "card": ("00", "0 0", "0-0"),
    "phone": ("+0",),
    "login": ("://",),
    "iban": ("iban",),
    "account": ("account n", "account:", "account #", "acct", "passport", "social security", "ssn", "customer n", "tax id"),
    "street": (" street", " avenue", " road", " boulevard", " lane"),
}

LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DIGITS = b"0123456789"
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(rb"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(rb"://([^\s/@:]+:[^\s/@]+)@")
IBAN = re.compile(rb"[Nn]?[Oo]?[.:# ]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
# The rest of the cue's words, then an identifier that holds a digit.
ACCOUNT = re.compile(rb"[a-z]{0,8}(?: ?(?:number|no|nr|id))?[.:# ]{1,3}([A-Z0-9](?:-?[A-Z0-9]){5,19})(?![A-Za-z0-9])", re.IGNORECASE)
STREET = re.compile(rb"[0-9]{1,5}[A-Za-z]?(?: [A-Z][A-Za-z'.-]{0,30}){1,4}\Z")
STREET_REACH = 130

SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))


def passes_luhn(digits: bytes) -> bool:
    """The check-digit rule of payment cards."""
    values = [c - 48 for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def passes_iban(value: bytes) -> bool:
    """The check-digit rule of bank accounts: letters count as 10 to 35, and the rest by 97 is 1."""
    return int("".join(str(int(chr(c), 36)) for c in value[4:] + value[:4])) % 97 == 1


def expand(raw: bytes, kind: str, at: int, low: int) -> tuple[int, int, bool] | None:
    """The span around the anchor at ``at``, starting at ``low`` or later, and whether it is valid."""
    if kind == "email":
        start = low + len(raw[low:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(raw, at + 1) if start < at else None
        return domain and (start, domain.end(), True)
    if kind == "ip":
        start = low + len(raw[low : at + 1].rstrip(DIGITS))
        found = IP.match(raw, start)
        return found and (start, found.end(), all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip(b"0") or b"0" for p in found[0].split(b"."))))
    if kind == "card":
        found = CARD.match(raw, at)
        digits = found[0].translate(None, b" -")
        return at, found.end(), 12 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        found = PHONE.match(raw, at)
        return found and (at, found.end(), 9 <= len(found[0].translate(None, b"+ ().-")) <= 15)
    if kind == "login":
        found = LOGIN.match(raw, at)
        return found and (*found.span(1), True)
    if kind == "iban":
        found = IBAN.match(raw, at + len("iban"))
        return found and (*found.span(1), passes_iban(found[1].replace(b" ", b"")))
    if kind == "account":
        cue = next(c for c in ANCHORS["account"] if raw[at : at + len(c)].translate(FOLD) == c.encode())
        found = ACCOUNT.match(raw, at + len(cue.rstrip(":#")))
        return found and (*found.span(1), sum(c in DIGITS for c in found[1]) >= 5)
    found = STREET.search(raw[max(low, at - STREET_REACH) : at])
    end = at + len(next(c for c in ANCHORS["street"] if raw[at : at + len(c)].translate(FOLD) == c.encode()))
    return found and (at - len(found[0]), end, True)


def anchors() -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for kind, words in ANCHORS.items():
        for word in words:
            machine.add_word(word, (kind, len(word)))
    machine.make_automaton()
    return machine


def personal_data(machine: ahocorasick.Automaton, text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every item in a text, in code points, by start and kind.

    Spans of one kind never overlap: the leftmost counts, and one that fails its
    check still uses up its text.
    """
    raw = text.encode("utf-8", "surrogatepass")
    spans, done, seen = [], dict.fromkeys(KINDS, 0), dict.fromkeys(KINDS, 0)
    for last, (kind, length) in machine.iter(raw.translate(FOLD).decode("latin-1")):
        at = last - length + 1
        if at < done[kind]:
            continue
        # An address can't reach back past the at-sign or dot of the anchor before it.
        found = expand(raw, kind, at, max(done[kind], seen[kind]))
        if kind in ("email", "ip"):
            seen[kind] = last + (kind == "email")
        if found:
            start, end, valid = found
            done[kind] = end
            if valid:
                spans.append((start, KINDS.index(kind), end))
    base = sorted(s for s in spans if s[1] < len(BASE_KINDS))
    reach = list(accumulate((end for _, _, end in base), max))  # how far the base spans up to each one go
    free = lambda start, end: not (before := bisect_left(base, (end,))) or reach[before - 1] <= start
    spans = sorted(base + [s for s in spans if s[1] >= len(BASE_KINDS) and free(s[0], s[2])])
    if len(raw) == len(text):
        return [(KINDS[kind], start, end) for start, kind, end in spans]
    points, byte, point = {}, 0, 0
    for cut in sorted({c for start, _, end in spans for c in (start, end)}):
        point += len(raw[byte:cut].decode("utf-8", "surrogatepass"))
        byte = cut
        points[cut] = point
    return [(KINDS[kind], points[start], points[end]) for start, kind, end in spans]


@F.arrow_udf(SPANS)
def spans_of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The personal data of each text; null texts have none."""
    machine = anchors()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in texts:
        found = (personal_data(machine, text.as_py() or "") for text in batch)
        yield pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in one] for one in found], kind)


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """``docs`` with an array of ``kind, start, end`` for all personal data in each text.

    Positions count code points, the end exclusive. Null and empty texts give an
    empty array, an empty table gives an empty table, and rows with null or
    repeated ids keep their own result. A column already named ``out_col`` is replaced.
    """
    return docs.withColumn(out_col, spans_of(F.col(text_col)))


def written(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Items of each base kind per document, with all spans and a digest of the base ones.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    found = find_personal_data(docs.select("doc_id", "text"), out_col="found").drop("text")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
