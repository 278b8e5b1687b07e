"""Detect and redact secrets using pattern matching and data-flow analysis.

Three patterns match the common formats. In addition, each text is lexed into assignments, constants are propagated
through variables and concatenations, and each literal is scored by the most sensitive name that it flows into. This
flags the literal in ``x = "..."; db_password = x``, but not ``password_file = "/etc/app.conf"``. Each text is
scanned independently, without a shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyhouse.llm.assignments import lex_assignments
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.tasks import (
    vectorize_text_function,
    temp_column_name,
    with_computed_columns,
)

MIN_SCORE = 0.5
REDACTED = "[REDACTED]"

# Kinds of finding, in tie-break order for findings with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_RUN = re.compile(b"x" * 24 + b"x*")
_HEX_MARKS = bytes(
    ord("x") if chr(byte) in "0123456789abcdef" else ord(" ") for byte in range(256)
)
_MIN_LENGTH = 6

# How strongly a word, or a pair of adjacent words, in a variable name indicates a secret.
_SENSITIVITY = {
    **dict.fromkeys(
        ("password", "passwd", "passphrase", "secret", "credential", "credentials"), 1.0
    ),
    **dict.fromkeys(
        (
            "apikey",
            "accesskey",
            "privatekey",
            "secretkey",
            "signingkey",
            "encryptionkey",
        ),
        1.0,
    ),
    **dict.fromkeys(("pwd", "token", "authorization", "bearer"), 0.9),
    **dict.fromkeys(("pass", "auth", "key", "salt"), 0.55),
}
# Words that mark a name as metadata about a secret (``password_file``) or as unrelated to secrets (``sort_key``).
_HARMLESS_WORDS = frozenset(
    """count dir endpoint env expires expiry field file format header hint label length limit name path pattern policy
    prefix primary prompt public size sort timeout type uri url""".split()
)
# Placeholder values that are not real secrets.
_PLACEHOLDER = re.compile(
    r"<.*>|\[.*\]|\{.*\}|%.*%|\$[A-Z_]+|(?i:change_?me|example|none|null|optional|password|placeholder|redacted"
    r"|required|string|todo|undefined|your[-_ ].*)"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_VARIABLE = re.compile(r"[^\W\d]+(?:[.-][^\W\d]+)*[.!?:]?")

# Values are truncated to this length for scoring, which keeps chains like ``a = a + a`` from growing without bound.
_MAX_SCORED_CHARS = 256


class Secret(NamedTuple):
    """A detected secret, as a span of code points with an exclusive end.

    The span covers only the secret. An ``assign`` match begins ``lead`` code points earlier, at the name.
    """

    kind: str
    start: int
    end: int
    score: float = 1.0
    lead: int = 0


@dataclass
class _Constant:
    """A variable's value, with the spans of its own literals and the constants it is derived from."""

    text: str = ""
    spans: list[tuple[int, int]] = field(default_factory=list)
    sources: list["_Constant"] = field(default_factory=list)
    reported: bool = False


def with_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``secrets`` array column with the results of ``find_secrets``. It is empty for null or empty text.

    Each row's full text is scanned independently, regardless of length or duplicates. An existing ``secrets`` column
    is replaced, other columns pass through, and empty input returns no rows.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long, score: double, lead: long>>"
    return with_computed_columns(
        docs,
        [sanitize_text()],
        vectorize_text_function(lambda text: (find_secrets(text, min_score),)),
        schema,
    )


def redact_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, replacement: str = REDACTED
) -> DataFrame:
    """Replace each secret in ``text`` with ``replacement``, merging overlapping spans.

    All rows and other columns are preserved. Texts without secrets, including nulls, are left unchanged.
    """
    temp_column = temp_column_name()
    redact_batch = vectorize_text_function(
        lambda text: (_redact_text(text, find_secrets(text, min_score), replacement),)
    )
    redacted_df = with_computed_columns(
        docs, [sanitize_text()], redact_batch, f"{temp_column} string"
    )
    return redacted_df.withColumn("text", coalesce(temp_column, "text")).drop(
        temp_column
    )


def _redact_text(text: str, secrets: list[Secret], replacement: str) -> str | None:
    parts, position = [], 0
    for secret in secrets:
        if not parts or secret.start > position:
            parts += [text[position : secret.start], replacement]
        position = max(position, secret.end)
    return "".join([*parts, text[position:]]) if parts else None


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Secret]:
    """Return the secrets in a text, sorted by start offset and then in ``KINDS`` order.

    ``assign`` is a value of six or more characters assigned directly to a keyword like "password", ``access`` is a
    cloud access key id, and ``hex`` is a run of 24 or more hexadecimal digits. A ``literal`` is a value that flows
    into a sensitive name, and is omitted if a pattern already matched the same span.
    """
    secrets = list(_find_pattern_secrets(text))
    pattern_spans = {(secret.start, secret.end) for secret in secrets}
    secrets += [
        secret
        for secret in _find_assigned_secrets(text, min_score)
        if (secret.start, secret.end) not in pattern_spans
    ]
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _find_pattern_secrets(text: str) -> Iterator[Secret]:
    if "=" in text or ":" in text:
        assign_matches = (
            match for match in _ASSIGN.finditer(text) if len(match[2]) >= _MIN_LENGTH
        )
        yield from (
            Secret("assign", *match.span(2), lead=match.start(2) - match.start())
            for match in assign_matches
        )
    yield from (Secret("access", *match.span()) for match in _ACCESS.finditer(text))
    # Map each code point to one marker byte: searching for a fixed string is much faster than for a character class.
    hex_mask = text.encode("ascii", "replace").translate(_HEX_MARKS)
    yield from (Secret("hex", *match.span()) for match in _HEX_RUN.finditer(hex_mask))


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Secret]:
    """Yield each literal that flows into an assignment scoring at least ``min_score``, with its highest score."""
    scored_constants = (
        (sensitivity * _score_value_plausibility(constant.text), constant)
        for name, constant in _propagate_constants(text)
        if (sensitivity := _score_name_sensitivity(name))
    )
    for score, constant in sorted(scored_constants, key=lambda pair: -pair[0]):
        stack = [constant] if score >= min_score else []
        while stack:
            source = stack.pop()
            if not source.reported:
                source.reported = True
                stack += source.sources
                yield from (
                    Secret("literal", start, end, score) for start, end in source.spans
                )


def _propagate_constants(text: str) -> Iterator[tuple[str, _Constant]]:
    """Yield each assignment's name and value, resolving variables to their most recently assigned values."""
    variables: dict[str, _Constant] = {}
    for assignment in lex_assignments(text):
        value = _Constant()
        for operand in assignment.operands:
            operand_text = text[operand.start : operand.end]
            if operand.kind != "string" and (source := variables.get(operand_text)):
                value.sources.append(source)
                value.text = (value.text + source.text)[:_MAX_SCORED_CHARS]
            elif operand.kind == "string" or (
                operand.kind == "word" and not _VARIABLE.fullmatch(operand_text)
            ):
                value.spans.append((operand.start, operand.end))
                value.text = (value.text + operand_text)[:_MAX_SCORED_CHARS]
        variables[assignment.name] = value
        yield assignment.name, value


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if (
        not words
        or words[-1] in _HARMLESS_WORDS
        or (words[-1] == "key" and _HARMLESS_WORDS.intersection(words[-2:]))
    ):
        return 0.0
    return max(
        _SENSITIVITY.get(term, 0.0)
        for term in [*words, *map(str.__add__, words, words[1:])]
    )


def _score_value_plausibility(value: str) -> float:
    """Score how much a value looks like a secret, from 0 for a placeholder to 1 for a high-entropy generated key."""
    if len(value) < _MIN_LENGTH or len(set(value)) < 3 or _PLACEHOLDER.fullmatch(value):
        return 0.0
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    has_digits_and_letters = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    looks_like_sentence = value.count(" ") > 1
    return (
        0.5
        + 0.3 * min(entropy / 4, 1.0)
        + 0.2 * has_digits_and_letters
        - 0.25 * looks_like_sentence
    )
