"""Flattening raw feed documents into typed records.

A raw document is one JSON array of ``{postId, title, user: {userId, name,
city}}`` elements.  Flattening parses the text once into a variant, explodes
the top-level array with each element's position, and reads the five fields
with the feed's casting rules (see ``feedmill.functions.json_values``).
Documents that are not arrays, and empty arrays, give no records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.json_values import cast_id, is_object, json_text, variant_type

RECORD_COLUMNS = ["raw_id", "pos", "is_object", "castable", "post_id", "post_title",
                  "user_id", "user_name", "user_city"]

# Reasons a clean run refuses a record or document, in the order they apply.
REJECT_REASONS = ["not_array", "not_object", "bad_post_id", "null_post_id",
                  "bad_user_id", "null_user_id"]


def elements(text: Column) -> Column:
    """The top-level array of a JSON document, NULL if the text is anything
    else.  Elements are parsed one by one, so a document may be larger than a
    single variant value."""
    wrapped = F.concat(F.lit('{"v":'), text, F.lit("}"))
    return F.from_json(wrapped, F.lit("v array<variant>"))["v"]


def parsed_documents(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw rows with ``elements``, the document's top-level array (NULL if it
    is not an array)."""
    return raw.select(F.col("id").alias("raw_id"), *keep, elements(F.col("json_file")).alias("elements"))


def record_fields(e: Column) -> dict[str, Column]:
    """The typed fields of one feed element, with the uncastable flags."""
    post_id, post_bad = cast_id(e, "$.postId")
    user_id, user_bad = cast_id(e, "$.user.userId")
    obj = is_object(e)
    return {
        "is_object": obj,
        "castable": ~(post_bad | user_bad),
        "post_id": post_id,
        "post_title": json_text(e, "$.title"),
        "user_id": user_id,
        "user_name": json_text(e, "$.user.name"),
        "user_city": json_text(e, "$.user.city"),
        "_post_bad": post_bad,
        "_user_bad": user_bad,
    }


def flatten_records(raw: DataFrame, keep: Sequence[str] = (),
                    with_element: bool = False) -> DataFrame:
    """One row per top-level element of each raw document that is an array.

    Columns: ``raw_id, pos`` (0-based), ``is_object, castable`` and the five
    typed fields, plus ``keep`` columns of the raw row.  ``with_element``
    also keeps the element itself as variant column ``element``.
    """
    docs = parsed_documents(raw, keep)
    exploded = docs.select("raw_id", *keep,
                           F.posexplode("elements").alias("pos", "element"))
    fields = record_fields(F.col("element"))
    cols = [F.col("raw_id"), F.col("pos").cast("int").alias("pos")]
    cols += [fields[c].alias(c) for c in RECORD_COLUMNS[2:]]
    cols += [F.col(k) for k in keep]
    cols += [fields["_post_bad"].alias("post_id_uncastable"),
             fields["_user_bad"].alias("user_id_uncastable")]
    if with_element:
        cols.append(F.col("element"))
    return exploded.select(*cols)


def is_accepted(records: DataFrame) -> Column:
    """A record a clean run loads: an object with castable, non-null ids."""
    return (records["is_object"] & records["castable"]
            & records["post_id"].isNotNull() & records["user_id"].isNotNull())


def accepted_records(records: DataFrame) -> DataFrame:
    return records.where(is_accepted(records))


def reject_reason(records: DataFrame) -> Column:
    """First reason a record is refused, NULL for accepted records."""
    return (F.when(~records["is_object"], F.lit("not_object"))
            .when(records["post_id_uncastable"], F.lit("bad_post_id"))
            .when(records["post_id"].isNull(), F.lit("null_post_id"))
            .when(records["user_id_uncastable"], F.lit("bad_user_id"))
            .when(records["user_id"].isNull(), F.lit("null_user_id")))


def refused(staging: DataFrame) -> DataFrame:
    """Everything a clean run refuses, from its staging rows: one row per
    document that is not a JSON array (``pos`` NULL) and one per array
    element that is not accepted, with the reason."""
    return staging.where(F.col("reason").isNotNull()).select(
        "raw_id", "pos", "filename", "reason", "payload")


STAGING_COLUMNS = [*RECORD_COLUMNS, "filename", "reason", "payload"]


def staging_rows(raw: DataFrame) -> DataFrame:
    """The staging table of a run, from one parse of each document.

    One row per array element (typed record, ``reason`` NULL when accepted)
    and one row per document that is not an array (``pos`` NULL, ``reason``
    ``not_array``); ``payload`` is the element's (or document's) JSON text
    for refused items.  Empty arrays give no rows.
    """
    docs = raw.select(F.col("id").alias("raw_id"), "filename", "json_file",
                      elements(F.col("json_file")).alias("elements"))
    exploded = docs.select("raw_id", "filename", "json_file", "elements",
                           F.posexplode_outer("elements").alias("pos", "element"))
    exploded = exploded.where(F.col("elements").isNull() | (F.size("elements") > 0))
    fields = record_fields(F.col("element"))
    not_array = F.col("elements").isNull()
    typed = exploded.select(
        "raw_id", F.col("pos").cast("int").alias("pos"), "filename", "json_file", "element",
        not_array.alias("_not_array"),
        *[F.when(~not_array, fields[c]).alias(c) for c in RECORD_COLUMNS[2:]],
        F.when(~not_array, fields["_post_bad"]).alias("post_id_uncastable"),
        F.when(~not_array, fields["_user_bad"]).alias("user_id_uncastable"))
    reason = F.when(F.col("_not_array"), F.lit("not_array")).otherwise(reject_reason(typed))
    return typed.select(
        *RECORD_COLUMNS, "filename", reason.alias("reason"),
        F.when(F.col("_not_array"), F.col("json_file"))
        .when(reason.isNotNull(), F.to_json("element")).alias("payload"))


def issue_flags(records: DataFrame) -> dict[str, Column]:
    """Dirt an element shows; several flags can hold for one element."""
    e = F.col("element")
    obj = F.col("is_object")
    post_kind = variant_type(e, "$.postId")
    user_kind = variant_type(e, "$.user")
    uid_kind = variant_type(e, "$.user.userId")
    has_user = F.coalesce(user_kind.startswith("OBJECT<"), F.lit(False))
    title = F.col("post_title")
    name_kind = variant_type(e, "$.user.name")
    city_kind = variant_type(e, "$.user.city")
    return {
        "null_element": F.coalesce(F.schema_of_variant(e) == "VOID", F.lit(False)),
        "post_id_missing": obj & has_user & post_kind.isNull(),
        "post_id_null": obj & (post_kind == "VOID"),
        "post_id_string": obj & (post_kind == "STRING"),
        "post_id_uncastable": F.col("post_id_uncastable"),
        "user_id_missing": obj & has_user & uid_kind.isNull(),
        "user_id_null": obj & has_user & (uid_kind == "VOID"),
        "user_id_string": obj & has_user & (uid_kind == "STRING"),
        "user_id_uncastable": F.col("user_id_uncastable"),
        "user_missing_or_null": obj & (user_kind.isNull() | (user_kind == "VOID")),
        "title_null": obj & title.isNull(),
        "title_empty": obj & (title == ""),
        "title_padded": obj & title.rlike(r"^\s|\s$"),
        "title_long": obj & (F.length(title) > 1000),
        "name_null": obj & has_user & (name_kind.isNull() | (name_kind == "VOID")),
        "city_null": obj & has_user & (city_kind.isNull() | (city_kind == "VOID")),
    }
