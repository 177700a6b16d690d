"""Extract literal assignments from source code and configuration text.

One lexer handles shell and ``.env`` files, INI, YAML, JSON, TOML, XML, query strings and string
assignments in most programming languages. It scans from each assignment operator, so it also finds
code embedded in prose. Constants are propagated in source order through simple variables,
concatenation, and ``$name``, ``${name}`` or ``{name}`` string interpolation.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Constant folding stops at this length, because ``a = a + a`` doubles a value on every line. The
# literals that make up a longer value are still tracked.
MAX_VALUE_LENGTH = 4096
_MAX_NAME_LENGTH = 200

_OPERATOR_PATTERN = re.compile(r"[:=>][=>]*")
# Matches a name, optionally quoted, indexed or typed, in the reversed text before an operator.
_REVERSED_TARGET_PATTERN = re.compile(
    r"""[ \t]*(?:(?:rts|gnirt[sS]|setyb)[ \t]*:[ \t]*)?\]?["']?([\w.-]*[A-Za-z_])""",
    re.ASCII,
)
_XML_ELEMENT_PATTERN = re.compile(r"\s*+([^<>]*+)</([A-Za-z_][\w.-]*)>")
_TERM_PATTERN = re.compile(
    r"""[ \t]*(?:
        [bfru]{0,2}(?P<quote>\"{3}|'{3}|["'`])(?P<quoted>(?:(?!(?P=quote))[^\\\n]|\\.)*+)(?P=quote)
      | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;&<>(){}\[\]])++)(?P<call>[(\[])?
    )""",
    re.VERBOSE,
)
_CONCAT_PATTERN = re.compile(r"[ \t]*(?:\+|\|\||\.\.?(?=[ \t]*[\"'$]))")
_VARIABLE_PATTERN = re.compile(r"\$?\{([A-Za-z_][\w.]*)\}|\$([A-Za-z_]\w*)")
_RECEIVER_PATTERN = re.compile(r"^(?:self|this)\.")


class Constant:
    """A resolved value, with the spans of its own literals and the constants it was built from."""

    def __init__(
        self, value: str, spans: list[tuple[int, int]], sources: list["Constant"]
    ):
        self.value = value
        self.spans = spans
        self.sources = sources

    @classmethod
    def joined(cls, parts: list["Constant"]) -> "Constant":
        if len(parts) == 1:
            return parts[0]
        value = ""
        for part in parts:
            value += part.value[: MAX_VALUE_LENGTH - len(value)]
        return cls(value, [], parts)


class Assignment(NamedTuple):
    """An assignment of ``constant`` to ``name``.

    ``doubtful`` flags an unquoted value after a colon, which may be ordinary prose.
    """

    name: str
    constant: Constant
    doubtful: bool


def read_assignments(text: str) -> Iterator[Assignment]:
    """Yield each assignment whose value consists of literals and previously assigned constants."""
    symbols: dict[str, Constant] = {}
    unquoted_end = query_start = 0
    for operator in _OPERATOR_PATTERN.finditer(text):
        if operator[0] == ">":
            if element := _XML_ELEMENT_PATTERN.match(text, operator.end()):
                start = element.start(1)
                value = element[1].rstrip()
                yield Assignment(
                    element[2],
                    _interpolate(text, start, start + len(value), symbols),
                    False,
                )
        elif operator[0] in ("=", ":", ":=", "=>") and (
            name := _parse_target(text, operator.start())
        ):
            # Inside an unquoted value, only a query string can start another assignment.
            is_nested = operator.start() < unquoted_end
            if is_nested and operator.start() - len(name) != query_start:
                continue
            terms = list(_iter_terms(text, operator.end()))
            parts = [part for term in terms if (part := _evaluate(text, term, symbols))]
            if terms and terms[-1]["bare"] and not is_nested:
                unquoted_end = terms[-1].end()
                query_start = text.find("?", *terms[-1].span()) + 1
            if not parts:
                symbols.pop(name, None)
                continue
            is_unquoted_literal = (
                terms[0]["bare"]
                and _RECEIVER_PATTERN.sub("", terms[0]["bare"]) not in symbols
            )
            symbols[name] = Constant.joined(parts)
            yield Assignment(
                name, symbols[name], bool(is_unquoted_literal) and operator[0] == ":"
            )


def _parse_target(text: str, end: int) -> str | None:
    match = _REVERSED_TARGET_PATTERN.match(
        text[max(end - _MAX_NAME_LENGTH, 0) : end][::-1]
    )
    return match and _RECEIVER_PATTERN.sub("", match[1][::-1])


def _iter_terms(text: str, start: int) -> Iterator[re.Match]:
    """Yield an expression's quoted and unquoted terms, stopping at the first call or subscript."""
    while (term := _TERM_PATTERN.match(text, start)) and not term["call"]:
        yield term
        if not (concat_op := _CONCAT_PATTERN.match(text, term.end())):
            return
        start = concat_op.end()


def _evaluate(
    text: str, term: re.Match, symbols: dict[str, Constant]
) -> Constant | None:
    if term["quote"]:
        return _interpolate(text, *term.span("quoted"), symbols)
    names = [_RECEIVER_PATTERN.sub("", name) for name in term["bare"].split("+")]
    if all(name in symbols for name in names):
        return Constant.joined([symbols[name] for name in names])
    if term["bare"].startswith("//") or _RECEIVER_PATTERN.match(term["bare"]):
        return None
    return _interpolate(text, *term.span("bare"), symbols)


def _interpolate(
    text: str, start: int, end: int, symbols: dict[str, Constant]
) -> Constant:
    """Return the literal ``text[start:end]`` with references to known constants substituted."""
    parts = []
    for variable in _VARIABLE_PATTERN.finditer(text, start, end):
        if source := symbols.get(variable[1] or variable[2]):
            parts += [_make_literal(text, start, variable.start()), source]
            start = variable.end()
    return Constant.joined([*parts, _make_literal(text, start, end)])


def _make_literal(text: str, start: int, end: int) -> Constant:
    return Constant(text[start:end], [(start, end)] if start < end else [], [])
