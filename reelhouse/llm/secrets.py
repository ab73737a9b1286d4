"""Credential detection in text, based on known patterns and assignments to sensitive names."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.assignments import Binding, parse_bindings
from reelhouse.llm.columns import with_arrow_columns
from reelhouse.llm.texts import decode_texts

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
# Patterns reported regardless of score, as (regex, capture group, minimum length of that group).
PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LITERAL = "literal"
SECRET_KINDS = (*PATTERNS, LITERAL)

# How strongly a word, or a pair of adjacent words, in an identifier indicates a secret.
NAME_WEIGHTS = {
    1.0: "password passwd pwd passphrase secret credential credentials apikey accesskey privatekey signingkey "
    "encryptionkey masterkey licensekey",
    0.9: "token pass bearer authorization",
    0.7: "auth salt dsn connectionstring",
    0.5: "key",
}
# Identifier suffixes that indicate metadata about a secret rather than the secret itself.
NON_SECRET_SUFFIXES = frozenset(
    "count dir endpoint error expiry field file format header hint id label length limit message name path pattern "
    "policy prompt size timeout ttl type uri url".split()
)
# Placeholder values that are not real secrets.
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)^(?:true|false|none|null|undefined|required|optional|string)$"
    r"|change[ _-]?me|example|placeholder|redacted|dummy|your[ _-]|^[<%]|\$\{|\{\{|^\{\w+\}$|^\$\w+$"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_WEIGHT_BY_WORD = {
    word: weight for weight, words in NAME_WEIGHTS.items() for word in words.split()
}

Finding = tuple[str, int, int, str | None, float]


def name_weight(name: str) -> float:
    """Score the sensitivity of an assignment target's name, from 0 to 1."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in NON_SECRET_SUFFIXES:
        return 0.0
    return max(
        _WEIGHT_BY_WORD.get(word, 0.0)
        for word in [*words, *map(str.__add__, words, words[1:])]
    )


def value_weight(value: str, quoted: bool) -> float:
    """Score how closely a value resembles a credential, from 0 to 1. Scoring 1 needs 64 bits of character entropy."""
    counts = Counter(value)
    if len(value) < 6 or len(counts) < 3 or _PLACEHOLDER_PATTERN.search(value):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in counts.values()
    )
    # An unquoted word without a digit is most likely a variable, or prose after a colon.
    is_bare_word = not quoted and not any(char.isdigit() for char in counts)
    return (0.6 + 0.4 * min(entropy_bits / 64, 1)) * (0.5 if is_bare_word else 1)


def _find_secret_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Yield literals that propagate to a sensitive name, attributing each to its highest-scoring name."""
    sensitive = (
        (weight, binding)
        for binding in parse_bindings(text)
        if (weight := name_weight(binding.name))
    )
    scored = [
        (weight * value_weight(binding.value, binding.quoted), binding)
        for weight, binding in sensitive
    ]
    seen: set[Binding] = set()
    for score, target in sorted(scored, key=lambda pair: -pair[0]):
        pending = [target] if score >= min_score else []
        while pending:
            if (binding := pending.pop()) not in seen:
                seen.add(binding)
                pending += binding.uses
                yield from (
                    (LITERAL, start, end, target.name, score)
                    for start, end in binding.spans
                )


def find_secrets(text: str, min_score: float = 0.6) -> list[Finding]:
    """Return (kind, start, end, name, score) for each secret, sorted by start and then by ``SECRET_KINDS`` order."""
    pattern_findings = [
        (kind, *match.span(), None, 1.0)
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(
        [*pattern_findings, *_find_secret_literals(text, min_score)],
        key=lambda finding: (finding[1], SECRET_KINDS.index(finding[0]), finding[2]),
    )


def with_secrets(docs: DataFrame, min_score: float = 0.6) -> DataFrame:
    """Add ``secrets``, an array of possibly overlapping ``[start, end)`` code point spans. It is empty for null text.

    Matches of ``PATTERNS`` are always reported. A ``literal`` is also reported if it is assigned to a sensitive
    ``name``, directly or through other constants, and :func:`name_weight` times :func:`value_weight` is at least
    ``min_score``. Each row is scanned independently.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [[find_secrets(text, min_score) for text in decode_texts(texts)]]

    spans_type = "array<struct<kind: string, start: bigint, end: bigint, name: string, score: double>>"
    return with_arrow_columns(docs, f"secrets {spans_type}", scan_batch, "text")


def redact_secrets(
    docs: DataFrame, min_score: float = 0.6, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each span that :func:`with_secrets` detects in ``text`` with ``mask``, merging overlapping spans."""

    def redact_text(text: str) -> str:
        parts, position = [], 0
        for _, start, end, *_ in find_secrets(text, min_score):
            if start >= position:
                parts += [text[position:start], mask]
            position = max(position, end)
        return "".join(parts) + text[position:]

    def redact_batch(texts: pa.Array) -> list:
        validity = texts.is_valid().to_pylist()
        return [
            [
                redact_text(text) if is_valid else None
                for text, is_valid in zip(decode_texts(texts), validity)
            ]
        ]

    return with_arrow_columns(docs, "text string", redact_batch, "text")
