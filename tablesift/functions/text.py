"""Text expressions: scrubbing, stripping, pattern tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted by scrubbing: C0 controls except tab, LF and CR, plus the
# Unicode replacement character U+FFFD.  DEL (U+007F) is kept.
SCRUB_CLASS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x{FFFD}]"
SCRUB_CHARS = "".join(chr(i) for i in [*range(0x00, 0x09), 0x0B, 0x0C, *range(0x0E, 0x20), 0xFFFD])

# White space as Python's str.strip() understands it (str.isspace), so that
# listings and log names are stripped the same way whatever produced them.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\x0C\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
NON_WHITESPACE_CLASS = WHITESPACE_CLASS.replace("[", "[^", 1)

# Well-formed e-mail address.  The optional final LF reproduces an anchored
# match whose end anchor also accepts one trailing newline; \z is the true end.
EMAIL_PATTERN = "^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}\\n?\\z"


def quote(name: str) -> str:
    """Backtick-quote a column name so `$`, dots and keywords are safe."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def scrub(c: Column) -> Column:
    """Delete control and replacement characters; null stays null.  A
    character-set deletion, cheaper per value than a regular expression."""
    return F.translate(c, SCRUB_CHARS, "")


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def has_question_mark(c: Column) -> Column:
    """Any `?` is read as a character lost to a wrong encoding."""
    return c.contains("?")


def is_invalid_email(c: Column) -> Column:
    """True for a non-null value that is not a well-formed address."""
    text = c.cast("string")
    return text.isNotNull() & ~text.rlike(EMAIL_PATTERN)
