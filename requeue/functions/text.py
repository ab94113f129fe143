"""Text helpers for identifiers and personal fields."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode-aware white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def id_text(col: Column) -> Column:
    """An id as event text: the value, or the text ``None`` when NULL."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """NULL, or empty after removing white space at both ends."""
    return col.isNull() | (strip_space(col) == F.lit(""))


def _normalized_identifier_udf():
    # Built inside a function so the UDF is shipped to Python workers by value.
    def norm(value):
        return unicodedata.normalize("NFC", value.strip()).upper()

    def normalized(values: pd.Series) -> pd.Series:
        return values.map(norm, na_action="ignore").astype(object)

    return F.pandas_udf(normalized, T.StringType())


_normalized_identifier = _normalized_identifier_udf()


def normalized_identifier(col: Column) -> Column:
    """Identifier with surrounding white space removed, in Unicode NFC form,
    upper-cased. Spark has no Unicode normalisation function, so this is a
    vectorised pandas UDF; prefer :func:`normalized_text`, which sends only
    non-ASCII text to Python."""
    return _normalized_identifier(col)


# Printable ASCII: NFC leaves it alone, the only white space is the blank,
# and upper-casing agrees between Python and the JVM.
_PRINTABLE_ASCII = r"\A[\x20-\x7e]*\z"


def normalized_text(col: Column) -> Column:
    """``col`` without surrounding white space, in Unicode NFC and upper case. Printable
    ASCII is handled by Spark itself; only other text goes to Python."""
    ascii_only = F.coalesce(col.rlike(_PRINTABLE_ASCII), F.lit(True))
    return F.when(ascii_only, F.upper(F.trim(col))).otherwise(_normalized_identifier(F.when(~ascii_only, col)))
