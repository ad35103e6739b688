"""Column expressions over JSON text and parsed variant values.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First non-white-space character of a valid JSON text, mapped to its type.
_TYPE_BY_FIRST_CHAR = {"[": "array", "{": "object", '"': "string",
                       "t": "boolean", "f": "boolean", "n": "null"}

# Spark's variant type names that hold a JSON number.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _wrapped(text: Column, prefix: str, suffix: str) -> Column:
    return F.try_parse_json(F.concat(F.lit(prefix), text, F.lit(suffix)))


def json_shape(text: Column) -> dict[str, Column]:
    """Describe a JSON text: ``valid``, ``top_type`` and ``n_elements``.

    ``valid`` means the text is exactly one JSON value, white space allowed
    around it.  Spark's parser stops after the first value, so the text is
    parsed inside an array and inside an object: text with anything after its
    first value cannot close both, and a second value shows up as a second
    array element.  The elements of an array are parsed one by one, so a
    document may be larger than a single variant value.
    """
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    is_array = first == "["
    arrays = F.from_json(F.concat(F.lit("["), text, F.lit("]")), F.lit("array<array<variant>>"))
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), F.lit("v array<variant>"))["v"]
    as_array = F.try_variant_get(_wrapped(text, "[", "]"), "$", "array<variant>")
    as_object = _wrapped(text, '{"v":', "}")
    valid = F.coalesce(
        F.when(is_array, (F.size(arrays) == 1) & arrays[0].isNotNull() & inside.isNotNull())
        .otherwise((F.array_size(as_array) == 1) & as_object.isNotNull()), F.lit(False))
    kind = F.lit("number")
    for char, name in _TYPE_BY_FIRST_CHAR.items():
        kind = F.when(first == char, F.lit(name)).otherwise(kind)
    top_type = F.when(valid, kind)
    n_elements = F.when(valid & is_array, F.size(inside).cast("bigint"))
    return {"valid": valid, "top_type": top_type, "n_elements": n_elements}


def variant_type(value: Column, path: str) -> Column:
    """Spark type name of the value at ``path`` (``VOID`` for JSON null,
    SQL NULL when the path is absent)."""
    return F.schema_of_variant(F.variant_get(value, path, "variant"))


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT<"), F.lit(False))


def cast_id(value: Column, path: str) -> tuple[Column, Column]:
    """Read a feed id at ``path`` as bigint.

    Returns ``(id, uncastable)``.  A JSON number rounds half away from zero; a
    string of ASCII digits with an optional leading ``-`` gives its value.
    Anything else present and non-null (other text, booleans, objects, values
    out of range) is uncastable and reads as NULL.  A missing path or JSON
    null is NULL but not uncastable.
    """
    kind = variant_type(value, path)
    text = F.try_variant_get(value, path, "string")
    from_text = F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))
    number = F.try_variant_get(value, path, "decimal(38,0)").try_cast("bigint")
    is_number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    result = (F.when(kind == "STRING", from_text)
              .when(is_number, number))
    uncastable = kind.isNotNull() & (kind != "VOID") & result.isNull()
    return result, uncastable


def json_text(value: Column, path: str) -> Column:
    """Text at ``path``: a JSON string exactly as delivered, any other
    non-null value as its compact JSON text, NULL when absent or null."""
    kind = variant_type(value, path)
    return (F.when(kind == "STRING", F.variant_get(value, path, "string"))
            .when(kind != "VOID", F.to_json(F.variant_get(value, path, "variant"))))
