"""Spans of e-mail addresses, IP addresses, card and phone numbers in texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long runs of letters cost one pass."""
    done = 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        if domain:
            while start > done and text[start - 1] in LOCAL:
                start -= 1
        if start < at:
            done = domain.end()
            yield start, done
            at = text.find("@", done)
        else:
            at = text.find("@", at + 1)


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by kind and then start.

    IP parts are at most 255, cards have 16 to 19 digits that pass the Luhn check, phone
    numbers 8 to 15 digits.  A match that fails its check is dropped as a whole.
    """
    spans = [("email", a, b) for a, b in _emails(text)]
    if any(digit in text for digit in "0123456789"):
        for found in IP.finditer(text):
            parts = (part.lstrip("0") for part in found[0].split("."))
            if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
                spans.append(("ip", *found.span()))
        for found in CARD.finditer(text):
            if found.end() - found.start() >= 16:
                digits = NOT_DIGIT.sub("", found[0])
                if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                    spans.append(("card", *found.span()))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 8 <= len(NOT_DIGIT.sub("", found[0])) <= 15:
                spans.append(("phone", *found.span()))
    return spans
