"""Text helpers: tokenizers, UTF-16 lengths and byte re-decoding.

Tokenizers follow the splitting rules of the producing systems: a "word"
split is on runs of characters other than ASCII letters, digits and
underscore, and splits drop trailing empty tokens while keeping leading and
inner ones.  All helpers are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of word tokens: any run of characters other than ASCII letters,
# digits and underscore.
NON_WORD = r"\W+"


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens without empty ones."""
    return F.filter(F.split(F.lower(text), NON_WORD, -1), lambda p: p != F.lit(""))


def nonword_tokens(text: Column) -> Column:
    """Split on non-word runs keeping case, a leading empty and inner tokens.

    A text made only of separators gives no tokens; the empty text gives one
    empty token.
    """

    def drop_last(tokens: Column) -> Column:  # a run is one separator, so at most one trailing token is empty
        only_separators = (F.size(tokens) == 2) & (tokens[0] == "")
        return (
            F.when((text == "") | (F.element_at(tokens, -1) != ""), tokens)
            .when(only_separators, F.array().cast("array<string>"))
            .otherwise(F.slice(tokens, 1, F.size(tokens) - 1))
        )

    return F.transform(F.array(F.split(text, NON_WORD, -1)), drop_last)[0]  # so the text is split only once


def space_tokens(text: Column) -> Column:
    """Split on every single space character (U+0020), with the same rule for empty tokens."""
    kept = F.rtrim(text)
    return F.when((kept == "") & (text != ""), F.array().cast("array<string>")).otherwise(F.split(kept, " ", -1))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units; a null text has length 0.

    Code points above U+FFFF take two units, so the length is the code point
    count plus the number of such characters.
    """
    astral = F.length(F.regexp_replace(text, "[^\\x{10000}-\\x{10FFFF}]", ""))
    return F.coalesce(F.length(text) + astral, F.lit(0)).cast("int")


def latin1_bytes_as_utf8(text: Column) -> Column:
    """Re-read a text that shows one byte per character as UTF-8.

    Each character's code point is taken as one byte; invalid UTF-8 sequences
    become U+FFFD.  Text with a character above U+00FF is left as it is.
    """
    return F.when(
        text.rlike("^[\\x00-\\xff]*$"),
        F.make_valid_utf8(F.encode(text, "ISO-8859-1").cast("string")),
    ).otherwise(text)


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences as U+FFFD; null stays null."""
    return F.make_valid_utf8(data.cast("string"))
