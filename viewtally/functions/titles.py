"""Column functions for parsing and normalizing domain codes and page titles."""

import re
import unicodedata
from contextlib import suppress
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from viewtally.functions import ColumnOrName, as_column

_MOBILE_LABEL_PATTERN = r"\.m(?=\.|\z)"
_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def strip_mobile_labels(domain: ColumnOrName = "domain") -> Column:
    """Remove a domain's mobile labels: ``en.m.b`` becomes ``en.b``, and ``en.mu`` is unchanged."""
    return regexp_replace(domain, _MOBILE_LABEL_PATTERN, "")


def is_mobile(domain: ColumnOrName = "domain") -> Column:
    """Check whether a domain has the label ``m`` anywhere after its first label."""
    return as_column(domain).rlike(_MOBILE_LABEL_PATTERN)


def extract_namespace(page: ColumnOrName = "page") -> Column:
    """The prefix of ``Forum:Help``; empty for ``Help`` and for prose like ``Mars:_A_History``."""
    return regexp_extract(page, r"\A([^:]++):[^_]", 1)


def extract_title_words(page: ColumnOrName = "page") -> Column:
    """Tokenize a title into distinct runs of letters, marks and numbers, lowercased separately."""
    words = regexp_extract_all(page, lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    # Capital sigma lowercases differently at the end of a word, so join on spaces to keep boundaries.
    lowercase_words = split(lower(array_join(words, " ")), " ")
    return array_distinct(array_remove(lowercase_words, ""))


def canonicalize_title(page: ColumnOrName = "page") -> Column:
    """Percent-decode a title once, replace spaces with underscores and normalize to Unicode NFC.

    Decoding is skipped for the whole title if it has an invalid ``%`` escape or the decoded bytes
    are not UTF-8. Spark has no Unicode normalization, so a pandas UDF is used, but only for titles
    that may need it.
    """
    page = as_column(page)

    @pandas_udf("string")
    def canonicalize_udf(pages: pd.Series) -> pd.Series:
        return pages.map(_canonicalize, na_action="ignore")

    # Text below U+0300, the first combining mark, is always in NFC.
    needs_udf = page.rlike(r"%|[^\x00-\x{2FF}]")
    return coalesce(
        canonicalize_udf(when(needs_udf, page)), replace(page, lit(" "), lit("_"))
    )


def _canonicalize(page: str) -> str:
    if not re.search(_INVALID_ESCAPE_PATTERN, page):
        with suppress(UnicodeDecodeError):
            page = unquote_to_bytes(page).decode()
    return unicodedata.normalize("NFC", page.replace(" ", "_"))
