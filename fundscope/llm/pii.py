"""Personal data in texts: anchors found by Aho-Corasick, boundaries by local parsers.

One pass of an Aho-Corasick automaton over a text finds its anchors: at-signs, plus
signs, digits, address schemes and words that announce an identifier.
A parser for each anchor expands from there to the whole address or number and
checks it, so ordinary prose costs only the automaton's pass.

Kinds: ``email``, ``ip``, ``card`` (12 to 19 digits that pass Luhn's check), ``phone``
(international form), ``login`` (an address with a user name and password in it), ``iban`` (check
digits hold) and ``account`` (an account number, key or password after a word that announces it).
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.frames import map_batches, replace_text, texts_of

KINDS = ("email", "ip", "card", "phone", "login", "iban", "account")
SCHEMES = ("http://", "https://", "ftp://", "ssh://", "postgres://", "mysql://")
NUMBER_CUES = ("account", "acct", "passport", "ssn", "iban", "license", "licence")
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/:@]+:[^\s/@]+@[A-Za-z0-9.-]+(?::[0-9]+)?")
NUMBER = re.compile(r"(?:\s?(?:no|nr|number|id)\b)?[\s.:=#]{1,4}([A-Za-z]{0,4}[0-9][A-Za-z0-9-]{4,33})(?![A-Za-z0-9])")
SECRET = re.compile(r"""["']?\s?[:=]\s?["']?([A-Za-z0-9_/+.=-]{8,})""")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")


@cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, ("digit" if sign.isdigit() else sign, 1))
    for scheme in SCHEMES:
        found.add_word(scheme, ("scheme", len(scheme)))
    for name, cues in (("number", NUMBER_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in (cue, cue.capitalize(), cue.upper()):
                found.add_word(form, (name, len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, end exclusive, by start, then kind.

    Within a kind, spans are leftmost and don't overlap; a candidate that fails its check
    (Luhn's, parts of an IP address above 255, number of digits) is passed over whole.
    """
    spans: list[tuple[int, int, int]] = []
    resume = dict.fromkeys((*KINDS, "secret"), 0)

    def add(kind: str, start: int, end: int) -> None:
        spans.append((start, KINDS.index(kind), end))

    for last, (anchor, width) in _anchors().iter(text or ""):
        at, after = last - width + 1, last + 1
        if anchor == "digit":
            if at >= resume["ip"]:
                if found := IP.match(text, at):
                    parts = [part.lstrip("0") for part in found[0].split(".")]
                    if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                        add("ip", at, found.end())
                resume["ip"] = (found or DIGITS.match(text, at)).end()
            if at >= resume["card"]:
                found = CARD.match(text, at)
                resume["card"] = found.end() if found else after
                if found and 12 <= len(digits := found[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
                    add("card", at, found.end())
        elif anchor == "@":
            start = at
            while start > resume["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (found := DOMAIN.match(text, after)):
                add("email", start, found.end())
                resume["email"] = found.end()
        elif anchor == "+":
            if (found := PHONE.match(text, at)) and 9 <= sum(map(str.isdigit, found[0])) <= 15:
                add("phone", at, found.end())
        elif anchor == "scheme":
            if found := LOGIN.match(text, after):
                add("login", at, found.end())
        elif at == 0 or not text[at - 1].isalnum():
            cue = text[at:after].lower()
            if anchor == "secret":
                # A cue within what an earlier one has read finds the rest of that, and nothing else.
                found = SECRET.match(text, after) if after >= resume["secret"] else None
                if found:
                    resume["secret"] = found.end(1)
                    if not any(map(str.isdigit, found[1])):
                        found = None
            else:
                found = NUMBER.match(text, after)
            start = re.compile(r"[\s.:=#]*").match(text, after).end()
            if cue == "iban" and (iban := IBAN.match(text, start)) and _is_iban(iban[0]):
                add("iban", start, iban.end())
            elif found and found.start(1) >= resume["account"]:
                end = found.end(1) - len(found[1]) + len(found[1].rstrip(".="))
                add("account", found.start(1), end)
                resume["account"] = end
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def redact(text: str | None) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by its first kind in angle brackets."""
    parts, done = [], 0
    for kind, start, end in find_spans(text):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


SPANS = "spans array<struct<kind:string,start:int,end:int>>"


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for every row: the personal data in its whole text, in order.

    Null and empty texts have no spans. Repeated rows stay; other columns are ignored.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches):
        for batch in batches:
            found = pa.array(([dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)]
                              for t in texts_of(batch.column(1))), type=span)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, scan, f"id {rows.schema['id'].dataType.simpleString()}, {SPANS}")


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns, with the personal data in ``text_col`` replaced by its kind. Null and empty texts stay as they are."""
    return replace_text(docs, text_col, redact)
