"""String expressions: identifier normalisation, byte and character lengths,
and name folding that ignores case and accents."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which names differing only in case or accents compare equal
# (É equals e, ñ equals n).
FOLD_COLLATION = "UNICODE_CI_AI"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_identifier(col) -> Column:
    """Remove every character that is not an ASCII letter or digit, then
    upper-case. Stripping comes first so that a non-ASCII letter that
    upper-cases to ASCII (``ß`` to ``SS``) is removed, not kept."""
    return F.upper(F.regexp_replace(_c(col), "[^A-Za-z0-9]", ""))


def byte_length(col) -> Column:
    """UTF-8 length in bytes (``Ñ`` counts 2)."""
    return F.octet_length(_c(col))


def char_length(col) -> Column:
    """Length in Unicode characters (code points)."""
    return F.char_length(_c(col))


def strip_space(col) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def _accented() -> tuple[str, str]:
    """Lower-case letters of the Latin and Greek blocks with their accents, and
    the same letters without."""
    pairs = []
    for code in (*range(0x00C0, 0x0250), *range(0x0370, 0x0400), *range(0x1E00, 0x2000)):
        plain = unicodedata.normalize("NFD", chr(code))
        if len(plain) > 1 and all(unicodedata.combining(c) for c in plain[1:]) and chr(code).islower():
            pairs.append((chr(code), plain[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def plain_text(col) -> Column:
    """The string in lower case, without accents and outer white space, to
    compare names letter by letter."""
    bare = F.translate(F.lower(strip_space(_c(col))), *_accented())
    return F.regexp_replace(bare, r"\p{M}", "")


def fold(col) -> Column:
    """The string under a case- and accent-insensitive collation: grouping or
    comparing on it merges names that differ only in case or accents."""
    return F.collate(_c(col), FOLD_COLLATION)
