"""Text cleaning expressions for name-and-address fields.

All of these return a ``Column`` and stay inside whole-stage code generation.
Missing values come in several spellings; ``blank`` reads SQL NULL as ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a cleaned field may keep: printable ASCII, U+0020 to U+007E.
NOT_PRINTABLE = "[^ -~]"
# Junk characters removed on top of the non-printable ones by the strict cleaner.
STRICT_JUNK = r"[^ -~]|[*\[\]-]"
# Characters deleted from business names: ASCII '!' through '@', and ~ ^ { }.
NAME_PUNCT = r"[!-@~^{}]"
# Symbols deleted from street lines.
STREET_SYMBOLS = r"[~!@#$%^&*()+={}:;]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: str | Column) -> Column:
    """NULL read as the empty string."""
    return F.coalesce(col_(c), F.lit(""))


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces (only U+0020, as Spark's ``trim``)."""
    return F.trim(col_(c))


def clean_printable(c: str | Column) -> Column:
    """Delete every character outside printable ASCII, then trim spaces."""
    return F.trim(F.regexp_replace(col_(c), NOT_PRINTABLE, ""))


def clean_strict(c: str | Column) -> Column:
    """Like ``clean_printable`` but also deletes '*', '-', '[' and ']'."""
    return F.trim(F.regexp_replace(col_(c), STRICT_JUNK, ""))


def key_field(c: str | Column) -> Column:
    """A field as used in match and join keys: NULL as '', trimmed, upper-cased."""
    return F.upper(F.trim(blank(c)))


def zip5_of(c: str | Column) -> Column:
    """The first five characters of a zip (fewer when it is shorter)."""
    return F.substring(col_(c), 1, 5)


def surr_key(source_file: str | Column = "source_file", line_no: str | Column = "line_no") -> Column:
    """A record's surrogate key: file name, '_', 1-based line number."""
    return F.concat(col_(source_file), F.lit("_"), col_(line_no).cast("string"))


def vendor_of(source_file: str | Column = "source_file") -> Column:
    """The vendor of a delivered file: its name before the first underscore."""
    return F.substring_index(col_(source_file), "_", 1)


def normalize_name(c: str | Column, keep_ce: bool = False) -> Column:
    """Upper-case a business name, delete punctuation and digits, drop the word CE, trim.

    Inner runs of spaces are kept.  With ``keep_ce`` the word CE survives.
    """
    s = F.regexp_replace(F.upper(blank(c)), NAME_PUNCT, "")
    if not keep_ce:
        s = F.regexp_replace(s, r"(?<!\w)CE(?!\w)", "")
    return F.trim(s)


def normalize_street_line(c: str | Column) -> Column:
    """Scrub one street line: drop symbols, blank digit-only lines, drop the word NULL."""
    s = F.trim(F.regexp_replace(F.upper(blank(c)), STREET_SYMBOLS, ""))
    s = F.when(s.rlike("^[0-9]+$"), F.lit("")).otherwise(s)
    s = F.regexp_replace(s, r"(?<![^ ])NULL(?![^ ])", "")
    return F.trim(s)


def join_nonempty(sep: str, *cols: Column) -> Column:
    """Join the non-empty values with ``sep``; '' when all are empty."""
    return F.concat_ws(sep, *[F.when(c != "", c) for c in cols])


def confidence_pct(c: str | Column) -> Column:
    """The leading integer of a confidence label ('95% Confidence' -> 95), else NULL."""
    digits = F.regexp_extract(col_(c), r"^\s*([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))
