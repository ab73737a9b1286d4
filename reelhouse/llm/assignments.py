"""An error-tolerant lexer for assignments in source code and configuration files.

Supports syntax common to many languages rather than one grammar: ``name = value``, ``name: value``, ``name := value``,
``name => value``, ``name += value``, quoted and subscripted keys, type annotations, ``#define`` and XML elements.
Lexing restarts at each assignment, so prose or invalid syntax in between does not affect it, and code embedded
in string literals is also scanned. Runs in linear time on any input.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

_TARGET_PATTERN = re.compile(
    r"""
      (?<![\w.-]) [.-]{0,2} (?P<name> [A-Za-z_][\w.-]* ) ["']? \]? [ \t]*
        (?: :[ \t]* &?[A-Za-z][\w\[\]]* [ \t]+ (?==) )?
        (?P<operator> := | => | \+= | =(?!=) | :(?!:|//) ) [ \t]* (?: \(\s* | \\\n\s* )?
    | \#define [ \t]+ (?P<macro> \w+ ) [ \t]+
    | < (?P<element> [A-Za-z_][\w.-]* ) > (?P<content> [^<\n]+ ) </ (?P=element) >
    """,
    re.VERBOSE | re.ASCII,
)
_STRING_OR_VARIABLE_PATTERN = re.compile(
    r"""
      [bfruBFRU]{0,2} (?: (?P<fence> "{3} | '{3} ) (?P<block> [\s\S]*? ) (?P=fence)
                        | (?P<quote> ["'`] ) (?P<string> (?: \\. | (?!(?P=quote)) [^\\\n] )* ) (?P=quote)
                        | (?P<escaped> \\["'] ) (?P<inner> .*? ) (?P=escaped) )
    | \$\{? (?P<variable> [A-Za-z_]\w* ) \}?
    """,
    re.VERBOSE | re.ASCII,
)
_UNQUOTED_TOKEN_PATTERN = re.compile(
    r"""(?P<bare>[^\s"'`,;&<>()\[\]{}]+)(?P<call>[(\[])?""", re.ASCII
)
_NAME_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
# Concatenation of two terms: an explicit operator, or adjacency to another string or variable.
_CONCAT_PATTERN = re.compile(
    r"""[ \t]*(?:\+|\.\.?(?=[ \t]*["'$]))\s*|[ \t]*(?:\\\n\s*)?(?<!\\)(?=["'])|(?=\$)"""
)
_INTERPOLATION_PATTERN = re.compile(r"(?:\$?\{|\$)([A-Za-z_]\w*)\}?", re.ASCII)
_ASSIGNMENT_MARKERS = ("=", ":", "</", "#define")

# Expanding constants can double a value on every line. Characters past this limit do not affect secret detection.
_MAX_VALUE_LENGTH = 1024


@dataclass(eq=False)
class Binding:
    """An assignment to ``name``, with its literal ``spans`` and the constants and concatenated terms it ``uses``.

    ``value`` is the resolved value, and ``quoted`` is true if any part of it was a string literal.
    """

    name: str
    value: str = ""
    quoted: bool = False
    spans: list[tuple[int, int]] = field(default_factory=list)
    uses: list[Binding] = field(default_factory=list)

    def append(self, value: str, quoted: bool) -> None:
        self.value, self.quoted = (self.value + value)[
            :_MAX_VALUE_LENGTH
        ], self.quoted or quoted

    def use(self, dependency: Binding) -> str:
        self.uses.append(dependency)
        return dependency.value


class _Term(NamedTuple):
    """A term's kind, the span of its content, and the concatenation match that follows it, if any."""

    kind: str
    span: tuple[int, int]
    joiner: re.Match | None


class _TermLexer:
    """Lexer for the terms in a text. Caches the last unquoted token so assignments nested in it do not rescan it."""

    def __init__(self, text: str):
        self.text = text
        self._run: re.Match | None = None
        self._after_run: re.Match | None = None

    def at(self, position: int) -> _Term | None:
        """Return the term at ``position``, if any. Calls and subscripts return None because their value is unknown."""
        if match := _STRING_OR_VARIABLE_PATTERN.match(self.text, position):
            return _Term(
                match.lastgroup,
                match.span(match.lastgroup),
                _CONCAT_PATTERN.match(self.text, match.end()),
            )
        if not (self._run and self._run.start() <= position < self._run.end("bare")):
            if not (token := _UNQUOTED_TOKEN_PATTERN.match(self.text, position)):
                return None
            self._run, self._after_run = token, _CONCAT_PATTERN.match(
                self.text, token.end()
            )
        return (
            None
            if self._run["call"]
            else _Term("bare", (position, self._run.end()), self._after_run)
        )


def _parse_term(
    text: str, term: _Term, binding: Binding, constants: dict[str, Binding], first: bool
) -> None:
    """Append a literal or constant to ``binding``. An unknown bare word is a literal only as the ``first`` term."""

    def interpolate(match: re.Match) -> str:
        return binding.use(constants[match[1]]) if match[1] in constants else match[0]

    start, end = term.span
    if term.kind in ("block", "string", "inner"):
        binding.append(_INTERPOLATION_PATTERN.sub(interpolate, text[start:end]), True)
        if _INTERPOLATION_PATTERN.sub("", text[start:end]):
            binding.spans.append(term.span)
    # Match before slicing: copying the whole token for each nested assignment would take quadratic time.
    elif _NAME_PATTERN.fullmatch(text, start, end) and (
        constant := constants.get(text[start:end])
    ):
        binding.append(binding.use(constant), constant.quoted)
    elif term.kind == "bare" and first:
        binding.append(text[start : min(end, start + _MAX_VALUE_LENGTH)], False)
        binding.spans.append(term.span)


def _parse_value(
    lexer: _TermLexer,
    position: int,
    binding: Binding,
    constants: dict[str, Binding],
    suffix_cache: dict[int, Binding],
) -> None:
    """Parse the concatenation starting at ``position`` into ``binding``.

    The suffix after each operator is memoized by position in ``suffix_cache``, so shared suffixes are lexed once.
    """
    term, chain = lexer.at(position), [binding]
    while term:
        _parse_term(lexer.text, term, chain[-1], constants, first=len(chain) == 1)
        if not (concat_match := term.joiner):
            break
        term = (
            None if concat_match.end() in suffix_cache else lexer.at(concat_match.end())
        )
        chain.append(suffix_cache.setdefault(concat_match.end(), Binding(binding.name)))
    for suffix, prefix in pairwise(reversed(chain)):
        if suffix.spans or suffix.uses:
            prefix.append(prefix.use(suffix), suffix.quoted)


def parse_bindings(text: str) -> Iterator[Binding]:
    """Yield the constant assignments in ``text``, in order. Names resolve to their most recent assignment."""
    if not any(marker in text for marker in _ASSIGNMENT_MARKERS):
        return
    constants: dict[str, Binding] = {}
    suffix_cache: dict[int, Binding] = {}
    lexer, position = _TermLexer(text), 0
    while target := _TARGET_PATTERN.search(text, position):
        binding = Binding(target["name"] or target["macro"] or target["element"])
        position = target.end()
        if target["operator"] == "+=" and (previous := constants.get(binding.name)):
            binding.append(binding.use(previous), previous.quoted)
        if target["element"]:
            binding.append(target["content"], True)
            binding.spans.append(target.span("content"))
        else:
            _parse_value(lexer, position, binding, constants, suffix_cache)
        constants.pop(binding.name, None)
        if binding.spans or binding.uses:
            constants[binding.name] = binding
            yield binding
