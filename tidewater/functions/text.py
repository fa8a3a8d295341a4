"""Text helpers shared by the record and parsing operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_fields(value: Column | str, pattern: str = ",") -> Column:
    """Split at every match of ``pattern`` (a regex) and drop trailing empty fields.

    This is the field rule used for delimited lines: ``a,b,,`` gives
    ``[a, b]``, ``a,,b`` gives ``[a, "", b]``, ``,,`` gives ``[]`` and an
    empty line stays ``[""]``.
    """
    value = F.col(value) if isinstance(value, str) else value
    parts = F.split(value, pattern, -1)
    from_end = F.array_position(F.reverse(F.transform(parts, lambda x: x != "")), True)
    keep = F.when(from_end > 0, F.size(parts) - from_end + 1).otherwise(F.lit(0))
    return F.when(value == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, keep))


def decimal_text(value: Column | str) -> Column:
    """Read text as a decimal number after trimming spaces; null when it is not one."""
    value = F.col(value) if isinstance(value, str) else value
    t = F.trim(value)
    ok = t.rlike(r"^[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?$")
    return F.when(ok, t.try_cast("double"))


def field_text(fields: Column, index: int) -> Column:
    """The 0-based field ``index`` of a split array, null when the line is shorter."""
    return F.get(fields, index)


def one_json_object(text: Column, schema: T.StructType) -> Column:
    """The text as a struct, or null unless it is exactly one well-formed JSON object.

    Read as the only element of an array, so that anything after the object is an error too.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), strict)
    return F.when(text.rlike(r"^\s*\{") & (F.size(found) == 1), found[0])
