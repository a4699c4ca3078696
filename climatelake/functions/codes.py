"""School and tract codes.

A school code (DBN) is two district digits, a borough letter and a school number, for
example ``02M475``. A census-tract code (FIPS) has 11 digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Borough letter of a school code and the borough it stands for.
BOROUGH_BY_LETTER = {
    "M": "Manhattan",
    "X": "Bronx",
    "K": "Brooklyn",
    "Q": "Queens",
    "R": "Staten Island",
}

TRACT_CODE_WIDTH = 11


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(raw: Column | str) -> Column:
    """Strip white space (spaces, tabs, line breaks) from both ends and upper-case.

    Plain ``trim`` removes only spaces, so a regular expression handles the rest.
    Cleaning is idempotent.
    """
    return F.upper(F.regexp_replace(_col(raw), r"^\s+|\s+$", ""))


def district_from_code(dbn: Column | str) -> Column:
    """District number: the first two characters as an integer when both are digits."""
    head = F.substring(_col(dbn), 1, 2)
    return F.when(head.rlike(r"^[0-9]{2}$"), head.cast("int"))


def borough_from_code(dbn: Column | str, letters: dict[str, str] | None = None) -> Column:
    """Borough name from the third character of the code; case-sensitive, else NULL."""
    mapping = letters or BOROUGH_BY_LETTER
    letter = F.substring(_col(dbn), 3, 1)
    expr = None
    for key, name in mapping.items():
        expr = (F.when(letter == key, F.lit(name)) if expr is None
                else expr.when(letter == key, F.lit(name)))
    return expr


def pad_tract_code(code: Column | str, width: int = TRACT_CODE_WIDTH) -> Column:
    """Left-pad a tract code with zeros to ``width``; longer codes are kept whole.

    ``lpad`` alone would cut a longer code down to ``width`` characters.
    """
    c = _col(code).cast("string")
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)
