"""Column expressions for reading numbers out of raw text."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of the text; ``$`` would also match before a final line break.
STRICT_INT = r"^-?[0-9]+\z"
STRICT_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# Optional sign, then decimal digits of any script (Unicode category Nd).
ANY_SCRIPT_INT = r"^[+-]?\p{Nd}+\z"


@lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII equivalent, built from the Unicode
    database by rule (category Nd, digit value from ``unicodedata.decimal``)."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def strip_unicode_space(text: Column) -> Column:
    """Remove white space of any kind from both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def any_script_int(text: Column) -> Column:
    """The integer written in ``text`` (sign and digits of any script, nothing else), else null."""
    src, dst = _digit_translation()
    ascii_digits = F.translate(text, src, dst)
    return F.when(text.rlike(ANY_SCRIPT_INT), ascii_digits.try_cast("long"))


def lenient_int(raw: Column) -> Column:
    """Read a damaged integer label: the stripped text as an integer; else the text without its
    last character, stripped, as an integer; else 0.

    ' 7 ', '7x', '7.', '12;' give 7, 7, 7, 12; '-3' gives -3; '7.5', '7xy', 'x', '' give 0. So does
    an integer that needs more than 64 bits.
    """
    stripped = strip_unicode_space(raw)
    whole = F.when(stripped.rlike(ANY_SCRIPT_INT), F.coalesce(any_script_int(stripped), F.lit(0)))
    shortened = raw.substr(F.lit(1), F.greatest(F.length(raw) - 1, F.lit(0)))
    return F.coalesce(whole, any_script_int(strip_unicode_space(shortened)), F.lit(0).cast("long"))
