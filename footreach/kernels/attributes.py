"""Spark type inference and Arrow column conversion for attribute values of any layer format."""

import base64
import datetime
import json
import re
from collections.abc import Sequence
from contextlib import suppress
from typing import Any

import pyarrow as pa

# Pseudo-type used alongside Spark type names: a bigint that would lose precision as a double.
_WIDE_BIGINT = "wide bigint"
_VALUE_TYPES = {bool: "boolean", float: "double", bytes: "binary"}
_INTEGER_RANGES = {"boolean": range(2), "int": range(-(2**31), 2**31)}
_ISO_DATETIME_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[-+]\d\d:\d\d)?)?"
)


def infer_types(values: Sequence, declared_type: str | None = None) -> set[str]:
    """Infer the Spark types of the non-null values, preferring the declared type where it fits."""
    python_types = set(map(type, values)) - {type(None)}
    inferred = {
        _VALUE_TYPES.get(python_type, "string")
        for python_type in python_types - {int, str}
    }
    if int in python_types:
        integers = [value for value in values if type(value) is int]
        inferred |= {
            _infer_integer_type(agg(integers), declared_type) for agg in (min, max)
        }
    if str in python_types:
        strings = (value for value in values if type(value) is str)
        inferred.add(
            declared_type
            if all(_is_valid_datetime(text, declared_type) for text in strings)
            else "string"
        )
    return inferred


def find_common_type(types: set[str]) -> str | None:
    """Widen the result of ``infer_types`` to one lossless Spark type, or None if it is empty."""
    spark_types = {"bigint" if name == _WIDE_BIGINT else name for name in types}
    if len(spark_types) <= 1:
        return next(iter(spark_types), None)
    if spark_types == {"int", "bigint"}:
        return "bigint"
    return "double" if types <= {"int", "bigint", "double"} else "string"


def build_typed_column(values: Sequence, data_type: pa.DataType) -> pa.Array:
    """Convert values to an Arrow array of a compatible type.

    Any value can be converted to a string. Timestamps without a time zone are treated as UTC.
    """
    if pa.types.is_string(data_type):
        all_strings = set(map(type, values)) <= {str, type(None)}
        return pa.array(
            values if all_strings else list(map(as_text, values)), data_type
        )
    if pa.types.is_temporal(data_type):
        parse = (
            datetime.date if pa.types.is_date(data_type) else datetime.datetime
        ).fromisoformat
        return pa.array(
            [None if value is None else parse(value) for value in values], data_type
        )
    if pa.types.is_boolean(data_type):
        return pa.array(
            [None if value is None else bool(value) for value in values], data_type
        )
    return pa.array(values).cast(data_type)


def as_text(value: Any) -> str | None:
    """Serialize a value: bytes as base64, and numbers, booleans and nested values as JSON."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bytes):
        return base64.b64encode(value).decode()
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _infer_integer_type(value: int, declared_type: str | None) -> str:
    if value in _INTEGER_RANGES.get(declared_type, ()):
        return declared_type
    if abs(value) <= 2**53:
        return "bigint"
    return _WIDE_BIGINT if -(2**63) <= value < 2**63 else "string"


def _is_valid_datetime(text: str, declared_type: str | None) -> bool:
    if declared_type in ("date", "timestamp") and _ISO_DATETIME_PATTERN.fullmatch(text):
        with suppress(ValueError):
            (
                datetime.date if declared_type == "date" else datetime.datetime
            ).fromisoformat(text)
            return True
    return False
