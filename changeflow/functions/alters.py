"""The column changes that an ALTER TABLE statement makes."""

from __future__ import annotations

import re
from typing import NamedTuple

# Comments go; the content of executable comments (/*! ... */) stays.  Strings
# and quoted names are whole, so nothing inside them is taken for SQL.
_TOKEN = re.compile(
    r"""(?P<skip>\s+|\#[^\n]*|--(?=\s|$)[^\n]*|/\*!\d*|\*/|/\*(?!!).*?(?:\*/|$))
      | (?P<text>'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*")
      | `(?P<quoted>(?:[^`]|``)*)`
      | (?P<word>[\w$]+)
      | (?P<mark>.)""",
    re.VERBOSE | re.DOTALL,
)

# Words after ADD or DROP that begin something other than a column.
_OTHER_PARTS = {"INDEX", "KEY", "PRIMARY", "UNIQUE", "FULLTEXT", "SPATIAL", "FOREIGN", "CONSTRAINT", "CHECK", "PARTITION"}


class ColumnChange(NamedTuple):
    """A column ``old`` that is now called ``new`` and has type ``kind``.

    An added column has no ``old`` and a dropped one no ``new``; ``kind`` is
    None where the type stays.
    """

    old: str | None
    new: str | None
    kind: str | None


class Token(NamedTuple):
    kind: str
    text: str

    def says(self, *words: str) -> bool:
        return self.kind in ("word", "mark") and self.text.upper() in words


def tokens_of(sql: str) -> list[Token]:
    found = ((match.lastgroup, match[match.lastgroup]) for match in _TOKEN.finditer(sql))
    return [Token(kind, text) for kind, text in found if kind != "skip"]


def split_at(tokens: list[Token], mark: str) -> list[list[Token]]:
    """The parts between marks that are in no brackets."""
    parts, depth = [[]], 0
    for token in tokens:
        depth += token.says("(") - token.says(")")
        if depth == 0 and token.says(mark):
            parts.append([])
        else:
            parts[-1].append(token)
    return parts


def skipped(tokens: list[Token], *words: str) -> list[Token]:
    """The tokens after any of the given words at their start."""
    while tokens and tokens[0].says(*words):
        tokens = tokens[1:]
    return tokens


def column_name(token: Token) -> str:
    text = token.text.replace("``", "`") if token.kind == "quoted" else token.text.strip('"')
    return text.strip().lower()


def defined(tokens: list[Token], old: str | None = None) -> ColumnChange | None:
    """A column given by its name and type."""
    if len(tokens) < 2:
        return None
    return ColumnChange(old, column_name(tokens[0]), tokens[1].text.lower())


def clause_changes(clause: list[Token]) -> list[ColumnChange | None]:
    if not clause:
        return []
    verb, rest = clause[0], clause[1:]
    named = bool(rest) and rest[0].says("COLUMN")
    rest = skipped(skipped(rest, "COLUMN"), "IF", "NOT", "EXISTS")
    if not rest or (not named and rest[0].says(*_OTHER_PARTS)):
        return []
    if verb.says("ADD"):
        parts = split_at(rest[1:-1], ",") if rest[0].says("(") else [rest]
        return [defined(part) for part in parts if part and not part[0].says(*_OTHER_PARTS)]
    if verb.says("DROP"):
        return [ColumnChange(column_name(rest[0]), None, None)]
    if verb.says("MODIFY"):
        return [defined(rest, column_name(rest[0]))]
    if verb.says("CHANGE"):
        return [defined(rest[1:], column_name(rest[0]))]
    if verb.says("RENAME") and named and len(rest) > 2:
        return [ColumnChange(column_name(rest[0]), column_name(rest[2]), None)]
    return []


def column_changes(sql: str | None) -> list[list[ColumnChange]]:
    """For each ALTER TABLE in the text, the columns it adds, drops and changes."""
    out = []
    for statement in split_at(tokens_of(sql or ""), ";"):
        if not statement or not statement[0].says("ALTER"):
            continue
        rest = skipped(statement[1:], "ONLINE", "OFFLINE", "IGNORE")
        if not rest or not rest[0].says("TABLE"):
            continue
        rest = skipped(rest[1:], "IF", "EXISTS")
        rest = rest[3:] if len(rest) > 1 and rest[1].says(".") else rest[1:]
        changes = [change for clause in split_at(rest, ",") for change in clause_changes(clause)]
        out.append([change for change in changes if change])
    return out


def altered(columns: dict[str, str], changes: list[ColumnChange]) -> tuple[dict[str, str], set[str]]:
    """Columns (name to type) after one statement, and the names that came or went.

    All parts of a statement speak of the columns as they were before it, so
    two columns can swap names.  Adding a column that exists, and changing or
    dropping one that doesn't, does nothing.
    """
    valid = [change for change in changes if change.old is None or change.old in columns]
    after = {name: kind for name, kind in columns.items() if name not in {change.old for change in valid}}
    moved = {change.old for change in valid if change.old != change.new} - {None}
    for change in valid:
        if change.new is not None and change.new not in after:
            after[change.new] = change.kind or columns[change.old]
            if change.new != change.old:
                moved.add(change.new)
    return after, moved
