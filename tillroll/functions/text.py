"""Text cleaning: missing-value tokens, Unicode trimming and blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing when they equal one of these exactly
# (the usual spreadsheet / pandas NA spellings). An empty field is missing too.
NA_TOKENS: tuple[str, ...] = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#NA", "#N/A", "#N/A N/A", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters treated as white space when trimming: the Unicode white-space set
# (ASCII controls TAB..CR, the file/group/record/unit separators, space, NEL,
# no-break space, ogham space, the U+2000..U+200A spaces, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic spaces).
WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

BYTE_ORDER_MARK = "\ufeff"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (plain ``trim`` only
    removes ASCII spaces). Most values carry no padding, so the multi-character
    trim only runs when the first or last character is white space."""
    ws = list(WHITESPACE)
    edge = F.substring(c, 1, 1).isin(ws) | F.substring(c, -1, 1).isin(ws)
    return F.when(edge, F.btrim(c, F.lit(WHITESPACE))).otherwise(c)


def na_to_null(c: Column, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """NULL when the untrimmed value is empty or exactly an NA token."""
    return F.when(~c.isin(["", *tokens]), c)
