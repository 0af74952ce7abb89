"""Generate labelled training texts without real PII by inserting synthetic values and hard negatives among corpus words."""

import random
import re
import string
from collections.abc import Sequence

from quintet.llm.pii.features import CUES, NON_PII_CUES, KEY_PREFIXES
from quintet.llm.pii.patterns import Span, extract_digits, iban_remainder, passes_luhn

# Template placeholders: <d3> expands to three random digits, and likewise for the other alphabets. <w> is a corpus word,
# <W> an uppercased corpus word, <o> an octet (0-255), <t> a top-level domain and <k> an API key prefix.
ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "h": "0123456789abcdef",
    "U": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "p": "!#$%&*?",
}
PLACEHOLDER_CHOICES = {
    "o": range(256),
    "t": ("com", "org", "net", "de", "fr"),
    "k": KEY_PREFIXES,
}
PLACEHOLDER_PATTERN = re.compile(r"<(\w)(\d*)>")

# Values identifiable by format alone.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "<w>.<w>@<w>.<t>|<w><d2>@<w>.<w>.<t>|<w> [at] <w> [dot] <t>|<w>(at)<w>.<t>|<w>.<w> at <w> dot <t>|"
        "<w> @ <w>.<t>"
    ),
    "ip": "<o>.<o>.<o>.<o>|<o>[.]<o>[.]<o>[.]<o>|2<d3>:<h3>::<h4>:<d3>|2<d3>:<h4>:<h4>:<h4>:<h2>:<h4>:<h3>:<h4>",
    "card": "4<d15>|5<d3> <d4> <d4> <d4>|4<d3>-<d4>-<d4>-<d4>|4<d3>.<d4>.<d4>.<d4>|37<d2> <d6> <d5>",
    "phone": (
        "+1 (<d3>) <d3>-<d4>|+<n><d> <d2> <d4> <d4>|+<n><d10>|(<d3>) <d3>-<d4>|<n><d2>-<d3>-<d4>|<n><d2>.<d3>.<d4>|"
        "1-<n><d2>-<d3>-<d4>|0<n> <d2> <d2> <d2> <d2>|0<n><d> <d4> <d4>|00<n><d> <d3> <d7>|+<n><d> <d3>/<d7>"
    ),
    "iban": "DE00<d18>|DE00 <d4> <d4> <d4> <d4> <d2>|FR00 <d4> <d4> <d4> <d4> <d4> <d3>|GB00<U4><d14>|ES00<d20>",
    "national_id": "<d3>-<d2>-<d4>",
    "secret": "AKIA<U16>|ASIA<U16>|<k><a36>|<k><a24>|<k><d12>-<a24>",
}
# Values that count as PII or secrets only when preceded by a cue word.
AMBIGUOUS_TEMPLATES = {
    "email": "<w> at <w>.<t>",
    "card": "<d16>|<d4> <d4> <d4> <d4>",
    "phone": "<n><d9>|<d3>-<d4>|<d3> <d3> <d3>|<n><d3> <d6>",
    "national_id": "<d9>|<d3> <d2> <d4>",
    "secret": "<h32>|<h40>|<h64>|<d><a23>|<a20>/<d><a18>",
}
PASSWORD_TEMPLATES = "<w><d4><p>|<a12>|<w><p><w><d2><a2>|<a6><p><d2>"
NON_PII_TEMPLATES = (
    "20<d2>-0<n>-1<d>|1<d>.0<n>.19<d2>|0<n>/2<d>/20<d2>|20<d2>-1<d>-0<n> 1<d>:<d2>:<d2>|19<d2>-20<d2>|<n> <d3> <d3>|"
    "<n>.<d3>.<d3>.<d3>.<d3>|<d3>.<d6>|0.<d9>|978-<d>-<d3>-<d5>-<d>|<h8>-<h4>-<h4>-<h4>-<h12>|<n><n><d>.<o>.9<d2>.<o>|"
    "<d2> <d2> <d3> <d> <d2> <d4> <d2> <d3>|19<d2> 20<d2> 19<d2> 20<d2> 20<d2>|<w>/<w>/<d4>/<w>-<w>-<w>|"
    "<w>_<w>_<w>_<d2>|<w> at <w>.<w>|<w> at <w>.<w>.<w>|<w>::<h3>|<d7>|<d8>|<d12>|<d13>|<d19>|AB<d14>|<d5>-<d4>|"
    "key: <w><w><w>|token = <w>.<w>(<w>)|password: ********|<W><W><W><W><W><W><W>"
)
CUE_TEMPLATES = (
    "{} ",
    "{}: ",
    "{} is ",
    "{} no. ",
    "{} number ",
    "{}=",
    '{} = "',
    '"{}": "',
)


def generate_example(words: Sequence[str], seed: int) -> tuple[str, list[Span]]:
    """Return a text with one synthetic value among random ``words``, and its spans (empty for a negative example)."""
    rng = random.Random(seed)
    kind, value, prefix = _sample_synthetic_value(rng, words)
    before = " ".join([*rng.choices(words, k=rng.choice([0, 6, 6, 6])), prefix])
    suffix = (
        '"' if prefix.endswith('"') else rng.choice(["", "", "", ".", ",", "!!", ")"])
    )
    after = " ".join([suffix, *rng.choices(words, k=rng.choice([0, 6, 6, 6]))])
    return before + value + after, (
        [Span(kind, len(before), len(before) + len(value))] if kind else []
    )


def _sample_synthetic_value(
    rng: random.Random, words: Sequence[str]
) -> tuple[str | None, str, str]:
    def sample_prefix(
        cues: str, probability: float = 1.0, templates: Sequence[str] = CUE_TEMPLATES
    ) -> str:
        cue = rng.choice([str.lower, str.title, str.upper])(rng.choice(cues.split()))
        return rng.choice(templates).format(cue) if rng.random() < probability else ""

    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] in ALPHABETS:
            return "".join(
                rng.choices(ALPHABETS[placeholder[1]], k=int(placeholder[2] or 1))
            )
        word = str(rng.choice(PLACEHOLDER_CHOICES.get(placeholder[1], words)))
        return word.upper() if placeholder[1] == "W" else word

    def generate_value(templates: str) -> str:
        return PLACEHOLDER_PATTERN.sub(
            fill_placeholder, rng.choice(templates.split("|"))
        )

    draw = rng.random()
    if draw < 0.35:
        kind = rng.choice([*UNAMBIGUOUS_TEMPLATES, "phone"])
        return (
            kind,
            _with_checksum(kind, generate_value(UNAMBIGUOUS_TEMPLATES[kind])),
            sample_prefix(CUES[kind], 0.3),
        )
    if draw < 0.38:
        return (
            "secret",
            generate_value(PASSWORD_TEMPLATES),
            sample_prefix(
                "password passwd pwd secret", templates=("{}: ", "{}=", '{} = "')
            ),
        )
    if draw < 0.7:
        kind = rng.choice(list(AMBIGUOUS_TEMPLATES))
        value = generate_value(AMBIGUOUS_TEMPLATES[kind])
        if draw < 0.52 or kind == "card" and passes_luhn(extract_digits(value)):
            return kind, value, sample_prefix(CUES[kind])
        return None, value, sample_prefix(NON_PII_CUES, 0.4)
    return None, generate_value(NON_PII_TEMPLATES), sample_prefix(NON_PII_CUES, 0.3)


def _with_checksum(kind: str, value: str) -> str:
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        if kind == "iban"
        else value
    )
