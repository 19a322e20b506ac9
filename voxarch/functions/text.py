"""String formatting and case conversion."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_template(template: str, **values: Column) -> Column:
    """Fill a ``str.format``-style template from columns. Returns null if any substituted value is null."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(values[name].cast("string"))
    return F.concat(*parts)


def unicode_upper(text: Column) -> Column:
    """Convert to uppercase using full Unicode case mapping, regardless of the executor locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")
