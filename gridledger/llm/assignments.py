"""Language-agnostic lexer that extracts assignments from source code and configuration.

Supports `name = value` and its variants (`:`, `:=`, `=>`, `<-`, `+=`), with quoted, dotted,
subscripted or typed names; `#define` and `ENV`; XML elements; and pairs of `name` or `key` and
`value`. Each value is parsed starting at its assignment, so an unmatched quote in prose can't
hide later assignments.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

NAME = r"[A-Za-z_][A-Za-z0-9_.-]*"
TARGET = re.compile(
    rf"""
    (?:\#define|\bENV)[ \t]+(?P<declared>{NAME})[ \t]+
    | <(?P<element>{NAME})>(?=(?P<content>[^<>\n]+)</)
    | (?<![A-Za-z0-9_.-])[.-]*(?P<name>{NAME})["']?\]?
      (?:[ \t]*:[ \t]*[A-Za-z&][A-Za-z\[\]<>?]*[ \t]+(?==))?
      [ \t]*(?::=|=>|<-|\+=|=(?!=)|:(?!//|:))[ \t]*
    """,
    re.VERBOSE,
)
OPERAND = re.compile(
    r"""
    [rbfuRBFU@]{0,2}(?P<quote>\"\"\"|'''|["'`])
    | \$\{(?P<braced>\w+)\}
    | (?P<call>[A-Za-z_][\w.]*)[(\[][ \t]*
    | (?P<bare>[^\s"'`,;()\[\]{}<>\\]+)
    """,
    re.VERBOSE,
)
BINARY_OPERATOR = re.compile(r"[ \t]*(?:\+|\.\.?(?=[ \t$\"'])|\|\||\?\?|or\b)[ \t]*")
SECOND_ARGUMENT = re.compile(r"""["'][\w.-]+["'][ \t]*,[ \t]*""")
STRING_STOP = re.compile(r"""\\.|["'`\n]""")
INTERPOLATION = re.compile(
    r"[$#]?\{\{? ?([A-Za-z_][\w.]*) ?\}?\}|\$([A-Z_][A-Z0-9_]*)\b"
)
VARIABLE = re.compile(r"\$?([A-Za-z_][\w.]*)")

# Calls that take a config key as the first argument and an optional default as the second.
LOOKUP_CALL = re.compile(r"(?i)env|get|conf|setting|propert|fetch|input|prompt|read")


@dataclass(frozen=True)
class Literal:
    """The span of a literal in the text. An unquoted literal may actually be a `variable`."""

    start: int
    end: int
    is_quoted: bool
    variable: str | None = None


@dataclass
class Assignment:
    """An assignment `target`, with the `literals` and variable `references` in its value."""

    target: str
    literals: list[Literal] = field(default_factory=list)
    references: list[str] = field(default_factory=list)


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield all assignments in order, including those nested in a quoted value."""
    position, key_literal = 0, None
    while match := TARGET.search(text, position):
        assignment = Assignment(match["declared"] or match["element"] or match["name"])
        if match["content"]:
            assignment.literals.append(Literal(*match.span("content"), is_quoted=True))
            position = match.end()
        else:
            position = _parse_value(text, match.end(), assignment)
        target = assignment.target.lower()
        if target == "value" and key_literal:
            assignment.target = text[key_literal.start : key_literal.end]
        key_literal = (
            assignment.literals[0]
            if target in ("name", "key") and assignment.literals
            else None
        )
        yield assignment


def _parse_value(text: str, position: int, assignment: Assignment) -> int:
    """Parse the operands at `position` into `assignment` and return where to resume scanning."""
    first_string_start = None
    while operand := OPERAND.match(text, position):
        position = operand.end()
        if operand["call"]:
            if LOOKUP_CALL.search(operand["call"]) or "[" in operand[0]:
                if not (default := SECOND_ARGUMENT.match(text, position)):
                    break
                position = default.end()
            continue
        if operand["quote"]:
            if (end := _find_string_end(text, position, operand["quote"])) < 0:
                break
            _add_string(text, position, end, assignment)
            first_string_start = first_string_start or position
            position = end + len(operand["quote"])
        elif operand["braced"]:
            assignment.references.append(operand["braced"])
        else:
            variable = VARIABLE.fullmatch(operand["bare"])
            assignment.literals.append(
                Literal(*operand.span(), False, variable and variable[1])
            )
        if not (operator := BINARY_OPERATOR.match(text, position)):
            break
        position = operator.end()
    return first_string_start or position


def _find_string_end(text: str, start: int, quote: str) -> int:
    """Return the index of the closing quote, or -1. Only triple-quoted strings may span lines."""
    if len(quote) == 3:
        return text.find(quote, start)
    terminators = (
        match
        for match in STRING_STOP.finditer(text, start)
        if match[0] in (quote, "\n")
    )
    terminator = next(terminators, None)
    return terminator.start() if terminator and terminator[0] == quote else -1


def _add_string(text: str, start: int, end: int, assignment: Assignment) -> None:
    """Add a string's constant parts as literals and its interpolated variables as references."""
    offsets = [start]
    for placeholder in INTERPOLATION.finditer(text, start, end):
        assignment.references.append(placeholder[1] or placeholder[2])
        offsets += placeholder.span()
    spans = zip(offsets[::2], [*offsets[1::2], end])
    assignment.literals += [Literal(lo, hi, True) for lo, hi in spans if lo < hi]
