"""Text normalization."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Java regex: any Unicode white space (the (?U) flag widens \s beyond ASCII).
_WS_RUN = r"(?U)\s+"
_WS_EDGES = r"(?U)^\s+|\s+$"


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


def nfc(col: Column) -> Column:
    """Unicode NFC form. Pure-ASCII values are already NFC; they reach the Python worker only as nulls."""
    non_ascii = col.rlike(r"[^\x00-\x7F]")
    return F.when(non_ascii, _nfc(F.when(non_ascii, col))).otherwise(col)


def strip_ws(col: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(col, _WS_EDGES, "")


def squash_ws(col: Column) -> Column:
    """Trim, then turn every inner run of white space into a single space."""
    return F.regexp_replace(strip_ws(col), _WS_RUN, " ")


def empty_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def clean_text(col: Column) -> Column:
    """Trimmed, white space squashed, NFC; empty becomes null; case kept."""
    return empty_to_null(nfc(squash_ws(col)))


def clean_code(col: Column) -> Column:
    """Trimmed, white space squashed, NFC and upper case; empty becomes null."""
    return empty_to_null(F.upper(nfc(squash_ws(col))))
