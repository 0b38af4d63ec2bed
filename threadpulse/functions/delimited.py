"""Parse CSV lines with a variable number of fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.functions.text import find_all_matches

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    ``from_csv`` is unsuitable because it needs a fixed schema and silently repairs bad quotes.
    """
    fields = find_all_matches(F.concat(line, F.lit(",")), f"({_FIELD_PATTERN}),", 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
