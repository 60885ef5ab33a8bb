"""High-precision PII detection using regex patterns and validation checks."""

from collections.abc import Iterator

import regex

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

# One pattern per PII kind. (*SKIP) avoids retrying a long failed match at every character.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

KINDS = list(PATTERNS)

_DIGITS = "0123456789"


def base_spans(text: str) -> list[Span]:
    """Return validated matches, sorted by kind and start. Spans of different kinds may overlap."""
    return [
        (kind, start, end)
        for kind, start, end in find_candidate_spans(text)
        if kind != "card" or passes_luhn(text[start:end])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield matches like ``base_spans``, but without the Luhn check on card numbers."""
    has_digit = any(digit in text for digit in _DIGITS)
    for kind, pattern in PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            for match in pattern.finditer(text):
                if _is_within_limits(kind, match.group()):
                    yield kind, *match.span()


def passes_luhn(number: str) -> bool:
    """Return whether ``number`` has a valid Luhn checksum, ignoring non-digit characters."""
    digits = [int(character) for character in reversed(number) if character in _DIGITS]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_within_limits(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    num_digits = sum(map(value.count, _DIGITS))
    return {
        "email": True,
        "card": 13 <= num_digits <= 19,
        "phone": 9 <= num_digits <= 15,
    }[kind]
