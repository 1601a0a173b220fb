"""JSON row images: reading fields, writing images, decoding them into typed columns.

Messages are parsed once into a ``VARIANT`` (``try_parse_json``); fields are
then read with ``try_variant_get``, which navigates the binary encoding
without re-parsing text.  Bad input yields nulls rather than task failures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeyard.schemas import TableSpec

_NUMERIC = {"int", "bigint", "smallint", "tinyint", "double", "float"}


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _path(field: str) -> str:
    return "$['" + field.replace("'", "\\'") + "']"


def parse_message(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; malformed text gives null."""
    return F.try_parse_json(_c(text))


def is_json_object(v: Column) -> Column:
    """True when the VARIANT ``v`` holds a JSON object (never null)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def json_extract_field(text: Column | str, field: str, type_: str = "string") -> Column:
    """Read one top-level field of a JSON message given as text; absent or bad gives null."""
    return F.try_variant_get(parse_message(text), _path(field), type_)


def variant_field(v: Column, field: str) -> Column:
    """The member ``field`` of a VARIANT object, as a VARIANT (null when absent)."""
    return F.try_variant_get(v, _path(field), "variant")


def decode_field(image: Column, field: str, type_: str) -> Column:
    """Read ``field`` of a VARIANT row image as ``type_``.

    Strings keep their exact text (a JSON number in a string column keeps its
    digits).  Numeric columns accept JSON numbers and numeric strings; booleans,
    objects, non-numeric text, JSON null and absent fields give null.
    """
    if type_ not in _NUMERIC:
        return F.try_variant_get(image, _path(field), type_)
    as_text = F.try_variant_get(image, _path(field), "string")
    value = F.try_variant_get(image, _path(field), type_)
    return F.when(~as_text.isin("true", "false"), value)


def decode_field_sql(image: str, field: str, type_: str) -> str:
    """SQL text of :func:`decode_field` for the VARIANT column named ``image``."""
    path = _path(field).replace("'", "''")
    if type_ not in _NUMERIC:
        return f"try_variant_get({image}, '{path}', '{type_}')"
    return (
        f"CASE WHEN try_variant_get({image}, '{path}', 'string') IN ('true', 'false') THEN NULL "
        f"ELSE try_variant_get({image}, '{path}', '{type_}') END"
    )


def decode_image_sql(image: str, spec: TableSpec, apply_defaults: bool = True) -> list[str]:
    """SQL select expressions decoding the VARIANT column ``image`` into ``spec``'s columns."""
    out = []
    for name, type_ in spec.columns:
        value = decode_field_sql(image, name, type_)
        if apply_defaults and name in spec.primitives:
            value = f"coalesce({value}, CAST(0 AS {type_}))"
        out.append(f"{value} AS `{name}`")
    return out


def decode_image(image: Column | str, spec: TableSpec, apply_defaults: bool = True) -> list[Column]:
    """Typed columns of ``spec`` read from a VARIANT row image, in declaration order.

    With ``apply_defaults`` the table's primitive columns turn null into 0, as
    the application's beans do, so an empty image gives id 0, zeros and nulls.
    ``image`` may be a column name, which builds each column from one SQL
    expression (fewer round trips while planning wide tables).
    """
    if isinstance(image, str):
        return [F.expr(e) for e in decode_image_sql(image, spec, apply_defaults)]
    cols = []
    for name, type_ in spec.columns:
        value = decode_field(image, name, type_)
        if apply_defaults and name in spec.primitives:
            value = F.coalesce(value, F.lit(0).cast(type_))
        cols.append(value.alias(name))
    return cols


def apply_primitive_defaults(spec: TableSpec, prefix: str = "") -> list[Column]:
    """Columns of an already typed table with its primitive columns null -> 0."""
    out = []
    for name, type_ in spec.columns:
        c = f"CAST(`{prefix}{name}` AS {type_})"
        if name in spec.primitives:
            c = f"coalesce({c}, CAST(0 AS {type_}))"
        out.append(F.expr(f"{c} AS `{name}`"))
    return out


def row_image_to_json(image: Column | None) -> Column:
    """JSON text of a row image (a struct or VARIANT); an absent image gives ``{}``.

    Struct members that are null are left out, as in the captured envelopes.
    """
    if image is None:
        return F.lit("{}")
    return F.coalesce(F.to_json(image), F.lit("{}"))
