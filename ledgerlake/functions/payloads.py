"""Helpers over pointer-encoded JSON payloads held as VARIANT arrays.

A page is ``{"nodes": [..., {"type": "data", "data": d}, ...]}`` where ``d`` is one flat array
of mixed values whose members refer to each other by index. ``get`` returns NULL for a negative
or out-of-range index, so a bad pointer reads as missing rather than wrapping around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def parse_nodes(payload: Column) -> Column:
    """The ``nodes`` array of a payload as ``array<variant>``; NULL for NULL or bad JSON."""
    return F.try_variant_get(F.try_parse_json(payload), "$.nodes", "array<variant>")


def data_of(node: Column) -> Column:
    return F.try_variant_get(node, "$.data", "array<variant>")


def vtype(v: Column) -> Column:
    """Type name of a variant value ('STRING', 'BIGINT', 'ARRAY<...>', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    return vtype(v).rlike(NUMBER_KIND)


def is_text(v: Column) -> Column:
    return vtype(v) == F.lit("STRING")


def is_array(v: Column) -> Column:
    return vtype(v).startswith("ARRAY")


def is_object(v: Column) -> Column:
    return vtype(v).startswith("OBJECT")


def as_int(v: Column) -> Column:
    """An integer pointer; NULL unless the value is a JSON integer."""
    return F.when(vtype(v).rlike(r"^(BIGINT|INT|SMALLINT|TINYINT)$"), F.try_variant_get(v, "$", "int"))


def as_text(v: Column) -> Column:
    return F.when(is_text(v), F.try_variant_get(v, "$", "string"))


def as_int_list(v: Column) -> Column:
    return F.when(is_array(v), F.try_variant_get(v, "$", "array<int>"))


def deref(d: Column, ptr: Column) -> Column:
    """``d[ptr]``, NULL when the pointer is NULL, negative or out of range."""
    return F.when((ptr >= 0) & (ptr < F.size(d)), F.get(d, ptr))


def first_if_list(v: Column) -> Column:
    """A list-wrapped value means its first element."""
    return F.when(is_array(v), F.try_variant_get(v, "$[0]", "variant")).otherwise(v)


def numeric_value(v: Column) -> Column:
    """A JSON number, or text reading as a decimal number, as DOUBLE; NULL otherwise."""
    from ledgerlake.functions.numeric import decimal_text_to_double, finite_or_null

    return (
        F.when(is_number(v), finite_or_null(F.try_variant_get(v, "$", "double")))
        .when(is_text(v), decimal_text_to_double(F.try_variant_get(v, "$", "string")))
    )
