"""Text handling: CSV field quoting, blanks, and Unicode-aware comparison keys.

Spark has no built-in Unicode normalisation or full case folding, so those two
use Arrow-batched pandas UDFs.  Callers apply them to already-distinct values
(lab names, emails after aggregation), never to every fact row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dash characters that read as a hyphen in lab names: U+2010 to U+2015 and U+2212.
_DASHES = "‐‑‒–—―−"
_DASH_RE = re.compile("[" + _DASHES + "]")
_SPACE_RE = re.compile(r"\s+")


def _fold(value):
    if value is None:
        return None
    return value.casefold()


def _normalise(value):
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value)
    text = _DASH_RE.sub("-", text)
    text = _SPACE_RE.sub(" ", text).strip()
    return text.casefold()


@F.pandas_udf(T.StringType())
def _casefold_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold, na_action="ignore")


@F.pandas_udf(T.StringType())
def _normalise_udf(s: pd.Series) -> pd.Series:
    return s.map(_normalise, na_action="ignore")


def casefold(c: Column) -> Column:
    """Full Unicode case folding (``ß`` matches ``ss``); white space and accents kept."""
    return _casefold_udf(c)


def normalise_label(c: Column) -> Column:
    """Comparison form of a label: NFKC, hyphen-like dashes as ``-``, white space
    runs collapsed and trimmed, then case-folded."""
    return _normalise_udf(c)


def blank_if_null(c: Column) -> Column:
    """Text for a file field: null becomes the empty string."""
    return F.coalesce(c.cast("string"), F.lit(""))


def csv_field(c: Column) -> Column:
    """One CSV field with minimal quoting.

    A field holding a comma, double quote, CR or LF is enclosed in double quotes
    with inner quotes doubled; any other field is written as is, untrimmed.
    """
    text = blank_if_null(c)
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)
