"""Strict patterns for PII that is always redacted, and looser ones for candidate generation. All run in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret")

EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

AT_PATTERN = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
DOT_PATTERN = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
SECRET_NAME_PATTERN = r"(?:password|passwd|pwd|passphrase|secret|token|key)"
# The first capture group of each pattern is the candidate span.
CANDIDATE_PATTERNS = [
    (
        "email",
        re.compile(
            rf"(?<![\w.%+-])(?=([\w.%+-]{{1,64}}+{AT_PATTERN}[\w-]++(?:{DOT_PATTERN}[\w-]++){{1,5}}))",
            re.IGNORECASE,
        ),
    ),
    (
        "ip",
        re.compile(r"(?<![0-9])([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9])"),
    ),
    (
        "ip",
        re.compile(r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
    ),
    (
        "iban",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ),
    (
        "secret",
        re.compile(
            r"(?<![\w+/-])((?=[A-Za-z_+/-]*+[0-9]|[A-Z]{20})[A-Za-z0-9_+/-]{16,}+={0,2})"
        ),
    ),
    (
        "secret",
        re.compile(
            rf"""{SECRET_NAME_PATTERN}["']? ?[:=] ?["']?([^\s"',;]{{6,}})""",
            re.IGNORECASE,
        ),
    ),
]
NUMBER_RUN_PATTERN = re.compile(r"\+?\(?[0-9]++\)?(?:[ ./-]?\(?[0-9]++\)?)*+")
NUMBER_GROUP_PATTERN = re.compile(r"\([0-9]+\)|\+?[0-9]+")
DIGIT_COUNTS_BY_KIND = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}
# Every format above contains a match for this pattern, so lines without one can be skipped.
PREFILTER_PATTERN = (
    r"[0-9@=:]|[A-Z]{20}|(?i:[\[({](?:at|dot|\.)[\])}]| dot | at [^ .]+\.[^ \n])"
)


class Span(NamedTuple):
    """A PII kind and its half-open range ``[start, end)`` in a text, measured in code points."""

    kind: str
    start: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Return the leftmost matches for each of the ``BASE_KINDS`` that pass validation, ordered by kind, then start."""
    spans = list(_find_emails(text))
    spans += [
        Span("ip", *match.span())
        for match in IP_PATTERN.finditer(text)
        if is_dotted_quad(match[0])
    ]
    cards = ((match, extract_digits(match[0])) for match in CARD_PATTERN.finditer(text))
    spans += [
        Span("card", *match.span())
        for match, digits in cards
        if 13 <= len(digits) <= 19 and passes_luhn(digits)
    ]
    spans += [
        Span("phone", *match.span())
        for match in PHONE_PATTERN.finditer(text)
        if 9 <= len(extract_digits(match[0])) <= 15
    ]
    return spans


def find_candidate_spans(
    text: str, start: int = 0, end: int | None = None
) -> list[Span]:
    """Return candidate PII and secret spans between ``start`` and ``end``. The spans may overlap."""
    bounds = start, len(text) if end is None else end
    spans = {
        Span(kind, *match.span(1))
        for kind, pattern in CANDIDATE_PATTERNS
        for match in pattern.finditer(text, *bounds)
    }
    return sorted(
        spans.union(
            *(
                _find_numeric_spans(text, *run.span())
                for run in NUMBER_RUN_PATTERN.finditer(text, *bounds)
            )
        )
    )


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return "".join([character for character in value if character in string.digits])


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def is_dotted_quad(value: str) -> bool:
    """Return whether ``value`` has exactly four digit groups, each a valid IPv4 octet (0-255)."""
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning backwards from each domain to avoid quadratic matching time on long words."""
    prev_end = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(prev_end, text.rfind("@", prev_end, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            prev_end = domain.end()
            yield Span("email", start, prev_end)


def _find_numeric_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield spans of up to seven consecutive digit groups whose total digit count fits a PII kind."""
    groups = [
        (*group.span(), len(group[0].strip("()+")))
        for group in NUMBER_GROUP_PATTERN.finditer(text, start, end)
    ]
    for i, (span_start, _, _) in enumerate(groups):
        n_digits = 0
        for _, span_end, n in groups[i : i + 7]:
            n_digits += n
            yield from (
                Span(kind, span_start, span_end)
                for kind, counts in DIGIT_COUNTS_BY_KIND.items()
                if n_digits in counts
            )
