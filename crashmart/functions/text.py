"""Expressions for headers, labels and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers prevent a stack overflow in the regex engine on very long fields.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_BODY})?[^,]*)'
_QUOTED_START = rf'^"({_QUOTED_BODY})"?'


def quote_name(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def standard_name(header: Column) -> Column:
    """Normalize a header to a column name: ``CRASH ID #`` becomes ``crash_id``. Accented letters are preserved."""
    underscored = regexp_replace(header, r"[^\p{L}\p{N}_]+", "_")
    return lower(btrim(underscored, lit("_")))


def strip_label(label: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, then remove all double quotes."""
    return replace(regexp_replace(label, r"(?U)^\s+|\s+\z", ""), lit('"'))


def csv_fields(line: Column) -> Column:
    """Split one CSV record into unquoted fields without trimming them.

    ``from_csv`` requires a known number of fields, but here it varies between files.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, _QUOTED_START, 1), lit('""'), lit('"')
        )
        return concat(unescaped, regexp_replace(field, _QUOTED_START, ""))

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def csv_value(fields: Column | str, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or the index is out of range."""
    return nullif(get(fields, index), lit(""))


def format_itemset(items: Column | str) -> Column:
    """Render a sorted array of items as ``{a, b}``."""
    return concat(lit("{"), array_join(items, ", "), lit("}"))
