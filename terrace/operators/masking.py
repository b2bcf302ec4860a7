"""Masking of personal data in texts by keyed stand-ins, so that masked values still match across tables."""

from __future__ import annotations

import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "card", "phone", "ip")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
#: No letter or digit may touch any of these.
ALONE = r"(?<![^\W_])(?:{})(?![^\W_])"
_NUMBER = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
OTHERS = {
    "card": re.compile(ALONE.format(r"[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3}")),
    "phone": re.compile(ALONE.format(r"\+1(?:[ .()\[\]-]*[0-9]){10}")),
    "ip": re.compile(ALONE.format(rf"{_NUMBER}(?:\.{_NUMBER}){{3}}")),
}
#: Hex digits of a stand-in: 128 bits, so that different values stay apart in tables of any size.
CODE_DIGITS = 32


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _next(kind: str, text: str, at: int, end: int) -> tuple[int, int, str] | None:
    """The first value of a kind from a place on; what fails its check digit may hold one that starts later."""
    while m := OTHERS[kind].search(text, at, end):
        if kind != "card" or passes_luhn(re.sub("[ -]", "", m[0])):
            return m.start(), m.end(), kind
        at = m.start() + 1
    return None


def _found(text: str, at: int, end: int) -> Iterator[tuple[int, int, str]]:
    """Cards, phones and addresses between two places, from left to right; each begins after the one before it."""
    ahead = {kind: _next(kind, text, at, end) for kind in OTHERS}
    while first := min(filter(None, ahead.values()), default=None):
        yield first
        ahead = {kind: _next(kind, text, first[1], end) if m and m[0] < first[1] else m for kind, m in ahead.items()}


def mask_text(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with each value as ``[kind:code]``, and how many of each kind were masked. Emails come first."""
    spans, at = [], 0
    for m in EMAIL.finditer(text) if "@" in text else ():
        spans += [*_found(text, at, m.start()), (*m.span(), "email")]
        at = m.end()
    spans += _found(text, at, len(text))
    parts, counts, at = [], dict.fromkeys(KINDS, 0), 0
    for start, end, kind in spans:
        value = text[start:end]
        plain = value.lower() if kind == "email" else value if kind == "ip" else re.sub("[^0-9]", "", value)
        code = hmac.new(key, f"{kind}:{plain}".encode(), "sha256").hexdigest()[:CODE_DIGITS]
        parts += [text[at:start], f"[{kind}:{code}]"]
        counts[kind] += 1
        at = end
    return "".join([*parts, text[at:]]), counts


def masked(text: str | Column, key: str) -> Column:
    """Struct of a text column: ``text`` masked with a secret ``key``, and the counts ``emails``, ``cards``, ``phones`` and ``ips``.

    Equal values get equal codes wherever the same key is used: emails whatever their case, cards and phones whatever parts their digits.
    Without the key a code can be neither reversed nor made again. Null texts stay null with counts of 0.
    """
    secret = key.encode()

    @F.pandas_udf("text string, emails long, cards long, phones long, ips long")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [(None, dict.fromkeys(KINDS, 0)) if t is None else mask_text(t, secret) for t in texts]
            yield pd.DataFrame({"text": [t for t, _ in found], **{f"{k}s": [n[k] for _, n in found] for k in KINDS}})

    return mask(text)
