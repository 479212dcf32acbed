"""Split lines of delimited text with an unknown number of fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_quoted(line: Column, separator: str = ",") -> Column:
    """Split a line into untrimmed fields, or return null if it has an unclosed quote.

    A field that starts with a double quote may contain separators and escaped (doubled) quotes up
    to the closing quote. Any other quote is treated as a literal character.
    """
    escaped_sep = re.escape(separator)
    field_pattern = f'(?:"((?:[^"]++|"")*+)"|(?!"))([^{escaped_sep}]*+){escaped_sep}'
    terminated_line = F.concat(line, F.lit(separator))
    unquoted_fields = F.zip_with(
        F.regexp_extract_all(terminated_line, F.lit(field_pattern), 1),
        F.regexp_extract_all(terminated_line, F.lit(field_pattern), 2),
        lambda quoted, plain: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), plain
        ),
    )
    is_well_formed = terminated_line.rlike(rf"\A(?:{field_pattern})*+\z")
    return F.when(~line.contains('"'), F.split(line, escaped_sep)).when(
        is_well_formed, unquoted_fields
    )
