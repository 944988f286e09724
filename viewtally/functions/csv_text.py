"""RFC 4180 CSV encoding and decoding that distinguishes null from the empty string.

Null is written as an empty, unquoted field. Strings that are empty or contain a comma, a double
quote or a line break are quoted, with inner quotes doubled. Nothing else is quoted, escaped or
trimmed.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract_all, replace, when

from viewtally.functions import ColumnOrName, as_column

_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'


def encode_field(value: ColumnOrName) -> Column:
    """Encode a value as a CSV field, quoting it if needed."""
    text = as_column(value).cast("string")
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return (
        when(text.isNull(), "")
        .when(text.rlike(r'\A\z|[,"\r\n]'), quoted)
        .otherwise(text)
    )


def decode_field(field: Column) -> Column:
    """Decode a CSV field to a string. The inverse of :func:`encode_field`."""
    inner = field.substr(lit(2), length(field) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def split_records(text: bytes) -> tuple[list[bytes], bytes]:
    """Split CSV bytes into complete records, without their newlines, and the incomplete remainder.

    A newline ends a record only if it is preceded by an even number of quotes.
    """
    data = np.frombuffer(text, np.uint8)
    newlines, quotes = (np.flatnonzero(data == ord(char)) for char in '\n"')
    ends = [-1, *newlines[np.searchsorted(quotes, newlines) % 2 == 0].tolist()]
    return [text[start + 1 : end] for start, end in pairwise(ends)], text[
        ends[-1] + 1 :
    ]


def split_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into an array of fields without decoding them."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
