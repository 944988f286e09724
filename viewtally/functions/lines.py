"""Parse and validate dump lines: ``domain page page_view_count bytes``, delimited by single spaces.

The format has no quoting or escaping, so quotes, backslashes and tabs are data and a field may be
empty. Spark's CSV reader would alter such titles, so lines are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    is_valid_utf8,
    lit,
    regexp_count,
    substring_index,
    when,
)

from viewtally.functions import ColumnOrName, as_column

MAX_DOMAIN_LENGTH = 20

_DOMAIN_AND_PAGE_PATTERN = rf"\A[^ ]{{0,{MAX_DOMAIN_LENGTH}}}+ [^ ]*+ "
_ANY_INT_LINE_PATTERN = _DOMAIN_AND_PAGE_PATTERN + r"[+-]?[0-9]++ [+-]?[0-9]++\z"
# Fast path: nine digits always fit in 32 bits, so nearly every line is validated without a cast.
_SMALL_INT_LINE_PATTERN = _DOMAIN_AND_PAGE_PATTERN + r"[0-9]{1,9}+ [0-9]{1,9}+\z"


def parse_line_fields(line: ColumnOrName = "line") -> dict[str, Column]:
    """Parse a well-formed line into four typed columns, keyed by field name."""

    def get_field(position: int) -> Column:
        return substring_index(substring_index(line, " ", position), " ", -1)

    return {
        "domain": substring_index(line, " ", 1),
        "page": get_field(2),
        "page_view_count": get_field(3).try_cast("int"),
        "bytes": substring_index(line, " ", -1).try_cast("int"),
    }


def is_well_formed(line: ColumnOrName = "line") -> Column:
    """Check that a line is UTF-8 with four fields, a valid domain length and two 32-bit integers."""
    line, fields = as_column(line), parse_line_fields(line)
    fits_int32 = fields["page_view_count"].isNotNull() & fields["bytes"].isNotNull()
    matches_format = line.rlike(_SMALL_INT_LINE_PATTERN) | (
        line.rlike(_ANY_INT_LINE_PATTERN) & fits_int32
    )
    return matches_format & is_valid_utf8(line)


def get_malformed_reason(line: ColumnOrName = "line") -> Column:
    """Return the reason code of the first check that a malformed line fails."""
    return (
        when(~is_valid_utf8(line), "bad_encoding")
        .when(regexp_count(line, lit(" ")) != 3, "field_count")
        .when(instr(line, " ") > MAX_DOMAIN_LENGTH + 1, "domain_too_long")
        .otherwise("bad_integer")
    )
