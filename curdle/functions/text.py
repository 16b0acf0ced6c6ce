"""Text normal form used to find brand and flavour spellings of the same name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_form_text(text: str | None) -> str | None:
    """Unicode NFC, white-space runs made one space, trimmed, lower case."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


def normal_form(c: Column | str) -> Column:
    """normal_form_text as a vectorised (Arrow) UDF; Spark has no Unicode normalisation.

    The UDF body is defined here, self-contained, so executors need only the standard
    library to run it.
    """

    @F.pandas_udf(T.StringType())
    def _normal(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        return texts.map(lambda t: " ".join(ud.normalize("NFC", t).split()).lower(), na_action="ignore")

    return _normal(F.col(c) if isinstance(c, str) else c)
