"""Generate labelled training data for the tagger when no annotated corpus is available.

Corpus excerpts are labelled with the strict patterns. Synthetic PII values are inserted between corpus
words to cover looser real-world formats, and synthetic dates, prices and similar values serve as
negative examples.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from factorloom.llm.pii.patterns import Span, is_valid, find_pattern_matches
from factorloom.llm.pii.tagger import LabelledText

# Placeholders: 9 is a digit, H a hexadecimal digit, N a number up to 255, W a word and T a top-level domain.
PII_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W_W9@W.W.T",
        "W.99@W9.W.T",
        "W-W@W-W.T",
        "W+W@W.T",
        "W[at]W.T",
        "W.W(at)W.T",
        "W [at] W [dot] T",
        "W (at) W (dot) T",
    ),
    "ip": (
        "N.N.N.N",
        "N.N.N.N",
        "N[.]N[.]N[.]N",
        "HHHH:HHHH:HHH:HHHH:HH:HHHH:HHHH:HHHH",
    ),
    "card": (
        "9999999999999999",
        "999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "09 99 99 99 99",
        "0999/9999999",
    ),
}
NON_PII_TEMPLATES = (
    "9",
    "N",
    "9999",
    "999999",
    "99999999",
    "9.9",
    "9.9.N",
    "N,999,999",
    "$N.99",
    "99%",
    "(9999)",
    "[N]",
    "9999-9999",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99:99:99",
    "+N",
    "@W",
    "W @ N",
    "W.T",
    "https://www.W.T/W/N",
    "(W)",
    "[W]",
    "W-W",
    "W_W9",
    "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
    "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",
    '"HHHHHHHHHHHHHHHHHHHHHHHH"',
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")
# (prefix, suffix) pairs that can surround a value in text.
_CONTEXT_DELIMITERS = ((" ", " "),) * 6 + (
    (" ", ". "),
    (" ", ", "),
    (": ", "\n"),
    ("\n", " "),
    (" (", ") "),
    (" <", "> "),
)
_VALUES_PER_EXAMPLE = 5
_WORD = re.compile(r"[^\W\d_]{2,12}")


def build_labelled_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[LabelledText]:
    """Return the pattern-labelled excerpts, plus examples that embed ``count`` synthetic values in excerpt text.

    An excerpt is skipped if any of its matches fails validation, since it may contain a mistyped value.
    """
    rng = random.Random(seed)
    examples, tokens = [], []
    for excerpt in excerpts:
        spans = list(find_pattern_matches(excerpt))
        if all(is_valid(kind, excerpt[start:end]) for kind, start, end in spans):
            examples.append((excerpt, spans))
        tokens += [
            token for token in excerpt.split(" ") if not re.search(r"[\d@]", token)
        ]

    fake_words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(500)
    ]
    tokens += [
        word
        + rng.choice(["", "", "", "", ",", ".", ".\n", rng.choice(string.punctuation)])
        for word in fake_words
    ]
    words = _WORD.findall(" ".join(tokens))
    examples += [
        _generate_synthetic_example(rng, tokens, words)
        for _ in range(count // _VALUES_PER_EXAMPLE)
    ]
    rng.shuffle(examples)
    return examples


def fill_template(template: str, rng: random.Random, words: Sequence[str]) -> str:
    """Generate a synthetic value by filling each placeholder in ``template`` at random."""
    choices = {
        "9": string.digits,
        "H": "0123456789abcdef",
        "N": range(256),
        "W": words,
        "T": _TOP_LEVEL_DOMAINS,
    }
    return "".join(
        str(rng.choice(choices[char])) if char in choices else char for char in template
    )


def _generate_synthetic_example(
    rng: random.Random, tokens: Sequence[str], words: Sequence[str]
) -> LabelledText:
    """Generate one labelled text with closely spaced values, so the network learns to reset after each one."""
    text, spans = "", []
    for _ in range(_VALUES_PER_EXAMPLE):
        kind = rng.choice([*PII_TEMPLATES, "email", None, None, None])
        value = fill_template(
            rng.choice(PII_TEMPLATES[kind] if kind else NON_PII_TEMPLATES), rng, words
        )
        prefix, suffix = rng.choice(
            (
                *_CONTEXT_DELIMITERS,
                (" ", rng.choice("!?;*#&$%") * rng.randint(1, 3) + " "),
            )
        )
        start = rng.randrange(len(tokens))
        text += " ".join(tokens[start : start + rng.choice([1, 1, 1, 2, 4])]) + prefix
        spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
        text += value + suffix
    return text, spans
