"""Parse CSV lines whose field count is not known in advance.

``from_csv`` needs one schema for all lines and cannot distinguish a short record from one with
trailing empty fields. The column count varies between export files, and validation needs the
actual field count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_BYTE_ORDER_MARK = "\ufeff"


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, keeping quoted commas and unescaping doubled quotes."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line's last field starts with a quote that is never closed."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte-order mark (BOM), if present."""
    return F.when(
        line.startswith(_BYTE_ORDER_MARK), F.substr(line, F.lit(2))
    ).otherwise(line)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
