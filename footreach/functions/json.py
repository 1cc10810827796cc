"""Strict parsing of JSON text.

Spark stops parsing after the first JSON value and ignores any trailing content. To detect this,
the input is wrapped in an array and followed by a random sentinel that it cannot predict. The input
is a single complete value if and only if the array has two elements and the second is the sentinel.
"""

import uuid

SENTINEL = f"seal_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'rejected')"
)


def wrap_with_sentinel(text: str) -> str:
    """Wrap the text in a JSON array, followed by the sentinel."""
    return f"""('[' || {text} || ',{{"{SENTINEL}":true}}]')"""


def parse_object(text: str, fields: str) -> str:
    """Parse a JSON object with the given fields; validate it with ``extract_parsed_object``."""
    schema = f"{SENTINEL} array<struct<{fields}, {SENTINEL} boolean>>, rejected string"
    return f"""from_json('{{"{SENTINEL}":' || {wrap_with_sentinel(text)} || '}}', '{schema}', {_STRICT_JSON_OPTIONS})"""


def extract_parsed_object(parsed: str) -> str:
    """Return the struct from a ``parse_object`` result; null on invalid JSON or a type mismatch."""
    elements = f"{parsed}.{SENTINEL}"
    is_valid = f"{parsed}.rejected IS NULL AND size({elements}) = 2 AND get({elements}, 1).{SENTINEL}"
    return f"if({is_valid}, get({elements}, 0), NULL)"
