"""Extract format and context features for candidate PII spans."""

import ipaddress
import math
import re
from collections import Counter

from quintet.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    is_dotted_quad,
    passes_luhn,
)

CONTEXT_CHARS = 32
# Cue words for each PII kind, followed by cue words for non-PII numbers and codes.
CUES = {
    "email": "contact correo courriel email mail mailto reach write",
    "ip": "address client host ip ipv6 login server",
    "card": "amex card carte cc credit debit karte mastercard payment tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp",
    "iban": "account bank compte cuenta iban konto transfer",
    "national_id": "security social ssn taxpayer",
    "secret": "api apikey auth bearer credential key passphrase passwd password pwd secret token",
}
NON_PII_CUES = "build checksum commit date invoice isbn item md5 order part price ref serial sha sku total tracking version"
# Access key prefixes used by well-known services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "hf_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Common formats, in order: phone number (three variants), SSN, grouped card number, date, amount, UUID, hex string.
FORMAT_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        r"\(?0\d{1,4}\)?(?:[ ./-]\d{2,8}){1,4}",
        r"(?:\+|00)[1-9].*",
        r"\d{3}-\d{2}-\d{4}",
        r"\d{4}([ .-])\d{4}\1\d{4}\1\d{4}",
        r"(?:\d{4}[./-]\d\d[./-]\d\d|\d\d?[./-]\d\d?[./-]\d{4})(?: \d+)?",
        r"\d{1,3}(?:[ .]\d{3})+|\d+\.\d+",
        r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
        r"[0-9a-fA-F]+",
    )
]
OBFUSCATION_PATTERNS = [
    re.compile(pattern, re.IGNORECASE)
    for pattern in (r"[\[({](?:at|dot|\.)", " at ", " dot ")
]
# The most common top-level domains in email addresses.
COMMON_TLD_PATTERN = re.compile(
    r"\W(?:com|org|net|edu|gov|info|io|co|uk|de|fr|es)\Z", re.IGNORECASE
)
WORD_PATTERN = re.compile(r"[^\W\d_]+\d?")
NUMBER_CONTINUATION_PATTERN = re.compile(r"[ ./:,-]?[()]?[ ./-]?\d")
CUE_WORDS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
NON_PII_CUE_WORDS = frozenset(NON_PII_CUES.split())


def span_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span."""
    kind, start, end = span
    before = text[max(0, start - CONTEXT_CHARS) : start]
    after = text[end : end + CONTEXT_CHARS]
    features = [
        *(kind == name for name in KINDS),
        *_format_features(kind, text[start:end]),
        *_context_features(kind, before, after),
    ]
    return list(map(float, features))


def _format_features(kind: str, value: str) -> list[float]:
    char_counts = Counter(value)
    digits = extract_digits(value)
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    char_ratios = [
        sum(n for c, n in char_counts.items() if predicate(c)) / len(value)
        for predicate in (str.isdigit, str.isupper, str.islower)
    ]
    entropy = -sum(
        n / len(value) * math.log2(n / len(value)) for n in char_counts.values()
    )
    return [
        *(
            len(value),
            len(digits),
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
            int(digits[:1] or -1),
        ),
        *(*char_ratios, 1 - sum(char_ratios), entropy, _is_valid(kind, value, digits)),
        *(char_counts[char] for char in " .-/(+:@_"),
        *(value.startswith(KEY_PREFIXES), bool(COMMON_TLD_PATTERN.search(value[-5:]))),
        *(bool(pattern.fullmatch(value)) for pattern in FORMAT_PATTERNS),
        *(bool(pattern.search(value)) for pattern in OBFUSCATION_PATTERNS),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    words = WORD_PATTERN.findall(before.lower())[::-1]

    def cue_distance(cues: frozenset[str]) -> int:
        return next((n for n, word in enumerate(words) if word in cues), CONTEXT_CHARS)

    boundary_features = [
        (
            bool(NUMBER_CONTINUATION_PATTERN.match(side)),
            side[:1].isalnum(),
            side[:1] in ("+", "/", "-", "_"),
            side[:1] in ('"', "'"),
        )
        for side in (before[::-1], after)
    ]
    is_assignment = before.rstrip("\"' ").endswith(("=", ":"))
    return [
        cue_distance(CUE_WORDS[kind]),
        cue_distance(NON_PII_CUE_WORDS),
        is_assignment,
        *boundary_features[0],
        *boundary_features[1],
    ]


def _is_valid(kind: str, value: str, digits: str) -> bool:
    if kind == "card":
        return passes_luhn(digits)
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "ip" and ":" in value:
        try:
            return len(digits) > 3 and bool(ipaddress.IPv6Address(value))
        except ValueError:
            return False
    return kind == "ip" and is_dotted_quad(value)
