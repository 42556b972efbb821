"""Detect PII in a single text: validated formats, plus other identifiers and their context patterns."""

import re

MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARACTERS = 64


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(
        (len(octet), octet) <= (3, "255")
        for octet in (octet.lstrip("0") for octet in value.split("."))
    )


def _is_card(value: str) -> bool:
    """Check that the value has 16 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)
    if not 16 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


# Regex and validator for each kind of PII. To keep matching linear on long runs, the email regex also
# consumes words without an @, which its validator rejects, and the IP regex never starts inside a number.
_FORMATS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda v: "@" in v,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9]+)+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}
KINDS = list(_FORMATS)

# Matches groups of digits, or a word containing a digit or an @.
_IDENTIFIER = re.compile(
    r"\(?[0-9]++(?:[ ()./-]{1,2}[0-9]++)+|(?<![A-Za-z_.+-])[A-Za-z_.+-]*+[0-9@][A-Za-z0-9_@.+-]*+"
)
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")

# Every validated match and every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def seed_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each format's leftmost matches that pass validation."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _FORMATS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical patterns around a span on the same line, such as ``call me _`` and ``me _ today``."""
    left = text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    right = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    before = _CONTEXT_WORD.findall(left.lower())
    after = _CONTEXT_WORD.findall(right.lower())
    return [
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]


def mentions(text: str) -> list[tuple[str | None, int, int, str, list[str]]]:
    """Return ``(kind, start, end, value, patterns)`` for all seed spans and identifiers that overlap no seed.

    The identifiers are not yet classified, so their kind is ``None``.
    """
    spans: list[tuple[str | None, int, int]] = [*seed_spans(text)]
    seed_mask = bytearray(len(text))
    for _, start, end in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    for match in _IDENTIFIER.finditer(text):
        start = match.start()
        end = match.start() + len(match[0].rstrip(".+-"))
        if end - start >= MIN_IDENTIFIER_LENGTH and not any(seed_mask[start:end]):
            spans.append((None, start, end))
    return [
        (
            *span,
            text[span[1] : span[2]].lower(),
            extract_context_patterns(text, *span[1:]),
        )
        for span in spans
    ]
