"""Lexer for assignment syntax common to source code and configuration files.

Documents mix prose with fragments of many languages, so string boundaries cannot be found reliably by scanning from
the start. Instead, the lexer searches for an assignment target and operator, then tokenizes the value that follows.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

_NAME = r"[A-Za-z_][\w.-]*+"
_TYPE = r"(?:Optional\[)?&?(?i:string|str|bytes)(?:[\]?]|[ ]\|[ ]None)?"

# Matches the syntax that introduces a value and captures the target name.
_TARGET = re.compile(
    rf"""(?<![\w.])(?:
        (?:name|key)["']?[ ]*+[:=][ ]*+["']?(?P<entry>{_NAME})["']?,?\s++["']?value["']?[ ]*+[:=]
      | (?:\#[ ]*+define|(?m:^)ENV)[ \t]++(?P<macro>{_NAME})[ \t]
      | (?:var|const)[ \t]++(?P<declared>{_NAME})[ \t]++string[ \t]*+=
      | (?<!\w-)(?P<variable>{_NAME})(?:
            (?:["']\]?|\[\d*+\])?[ \t]*+(?::[ \t]*+{_TYPE}[ \t]*+=|[:+]=|=>|<-[ ]|=(?![=~])|:(?![:/]))
          | \((?:["'](?P<argument>{_NAME})["'],(?=[ ]*+["']))?
        )
    ) | <(?P<element>{_NAME})>
      | ://[^\s/:@]*+:(?P<login>[^\s/@"']++)@""",
    re.VERBOSE | re.ASCII,
)
_SETTER = re.compile(r"(?:^|\.)(?:set|with)[A-Z_]\w*$")
_ASSIGNMENT_HINT = re.compile(r"[=:(<]|\#[ ]*define|ENV")

# Recursion limit for scanning values; deep enough for a connection string in a script in a YAML block.
_MAX_NESTING_DEPTH = 2

# Optional prefix between an operator and its value: a parenthesis, a line break, or an HTTP authentication scheme.
_VALUE_PREFIX = re.compile(
    r"""[ \t]*+(?:
        (?P<bracket>\()\s*+(?=[bfru]{0,2}["'`])
      | \\\r?\n
      | \r?\n(?=[ \t]++(?P<mark>["'])[^"'\n]*+(?P=mark)[ \t]*+(?![:=]))
      | (?:Basic|Bearer)[ ]
    )?""",
    re.VERBOSE,
)

# A single operand: a quoted string, a YAML block scalar, a variable reference, or an unquoted word.
_OPERAND = re.compile(
    r"""[ \t]*+(?:
        [bfru]{0,2}(?P<quote>\"\"\"|''')(?P<block>(?s:.*?))(?P=quote)
      | [bfru]{0,2}(?P<mark>["'`])(?P<string>(?:\\.|(?!(?P=mark))[^\\\n])*+)(?P=mark)?
      | [|>][+-]?\r?\n(?P<indent>[ ]++)(?P<indented>[^\r\n]*+(?:\r?\n(?P=indent)[^\r\n]*+)*+)
      | \$\{?(?P<reference>[A-Za-z_][\w.]*+)\}?
      | (?P<word>[^\s"'`,;&<>(){}\[\]]++)
    )""",
    re.VERBOSE,
)
# Concatenation of two operands: an operator, a line break next to a plus or after a backslash, or adjacent literals.
_CONCATENATION = re.compile(
    r"""[ \t]*+(?:\+\s*+|\.\.?|\|\|)[ \t]*+(?=[\w"'`$])
      | (?:\s*+\+|[ \t+]*+\\\r?\n|(?<=["']))[ \t]*+(?=["'])""",
    re.VERBOSE,
)
_NEXT_IN_BRACKETS = re.compile(r"""\s*+(?=[bfru]{0,2}["'])""")
_CHAINED = re.compile(r"[ \t]++=(?![=~>])")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}")
_STATEMENT_END = re.compile(
    r"[ \t]*+(?:$|[\r\n,;&<)}\]#]|(?<![=:])[\"']|//|\\\r?\n|--?\w|\w++=)"
)


@dataclass(frozen=True)
class Operand:
    """The kind and text span of an operand.

    ``kind`` is ``string`` (literal content), ``reference`` (a variable name), ``word`` (an unquoted token that may be
    either) or ``unclosed`` (an unterminated string).
    """

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Assignment:
    """A target name and the operands concatenated to form its value."""

    name: str
    operands: tuple[Operand, ...]


def lex_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in ``text`` in order. Runs in linear time.

    Supports ``=``, ``+=``, ``:``, ``:=``, ``<-`` and ``=>`` with quoted, indexed, typed or chained targets, as well as
    macros, XML elements, name/value entries, setters, calls with a quoted name and value, and passwords in URLs.
    Strings are scanned recursively for nested assignments, such as those in connection strings.
    """
    return (
        _scan_assignments(text, 0, len(text), _MAX_NESTING_DEPTH)
        if _ASSIGNMENT_HINT.search(text)
        else iter(())
    )


def _scan_assignments(
    text: str, position: int, end: int, remaining_depth: int
) -> Iterator[Assignment]:
    chained_assignments = []
    while target := _TARGET.search(text, position, end):
        name = target[target.lastgroup]
        position = target.end()
        if target.lastgroup == "login":
            yield Assignment(
                "url password",
                tuple(
                    _split_interpolated_string(
                        text, Operand("string", *target.span("login"))
                    )
                ),
            )
            continue
        if target[0].endswith("(") and not _SETTER.search(name):
            continue
        operands, position = _value(text, position, end)
        # An unquoted word that does not end the statement is prose, a call, or the next target (in a chained
        # assignment or after an empty value).
        if (
            operands
            and operands[-1].kind == "word"
            and not _STATEMENT_END.match(text, position, end)
        ):
            word = operands.pop()
            position = max(
                word.start,
                *(text.rfind(operator, word.start, word.end - 1) for operator in "=:"),
            )
            if target[0].endswith("=") and _CHAINED.match(text, word.end, end):
                chained_assignments.append(
                    Assignment(name, (Operand("reference", word.start, word.end),))
                )
                continue
            if (scheme_end := text.rfind("://", word.start, word.end)) >= 0:
                position = scheme_end
        if target[0].endswith("+="):
            operands.insert(0, Operand("reference", *target.span("variable")))
        yield Assignment(
            name,
            tuple(
                part
                for operand in operands
                for part in _split_interpolated_string(text, operand)
            ),
        )
        while chained_assignments:
            yield chained_assignments.pop()
        if remaining_depth:
            for operand in operands:
                yield from _scan_assignments(
                    text, operand.start, operand.end, remaining_depth - 1
                )


def _value(text: str, position: int, end: int) -> tuple[list[Operand], int]:
    """Parse the value at ``position`` and return its operands and end offset."""
    operands = []
    value_end = position
    prefix = _VALUE_PREFIX.match(text, position, end)
    position = prefix.end()
    while match := _OPERAND.match(text, position, end):
        value_end = match.end()
        kind = match.lastgroup if match.lastgroup in ("reference", "word") else "string"
        operands.append(
            Operand(
                "unclosed" if match.end("string") == value_end else kind,
                *match.span(match.lastgroup),
            )
        )
        concat_match = _CONCATENATION.match(text, value_end, end) or (
            prefix["bracket"] and _NEXT_IN_BRACKETS.match(text, value_end, end)
        )
        if not concat_match:
            break
        position = concat_match.end()
    return operands, value_end


def _split_interpolated_string(text: str, operand: Operand) -> Iterator[Operand]:
    """Split an interpolated string into literal segments and variable references."""
    start = operand.start
    if operand.kind == "string":
        for reference in _INTERPOLATION.finditer(text, start, operand.end):
            if reference.start() > start:
                yield Operand("string", start, reference.start())
            yield Operand("reference", *reference.span(1))
            start = reference.end()
    if start < operand.end:
        yield Operand(operand.kind, start, operand.end)
