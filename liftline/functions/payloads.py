"""SQL expressions for parsing JSON payloads, form-encoded payloads and numeric strings."""

from __future__ import annotations

from collections.abc import Sequence

from liftline.functions.expressions import let, string_array

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Matches a pair without "=", or a "%" that is not followed by two hex digits.
_MALFORMED_FORM_PATTERN = r"(\A|&)[^&=]++(&|\z)|%(?!\p{XDigit}{2})"

# Allows a sign, decimal point, exponent and padding. A plain cast also accepts "NaN", "1d" and hex.
_DECIMAL_PATTERN = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"

# Matches a JSON field with a numeric value. In valid JSON, a quote after a letter always ends a string.
_NUMERIC_MEMBER_PATTERN = r"(?<=\w)(\x22\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=[\s,}])"

# Doubles represent every integer exactly up to this value.
_MAX_EXACT_DOUBLE_INT = 2**53


def parse_json_documents(body: str, field_names: Sequence[str]) -> str:
    """Parse the given top-level fields of a JSON body as strings.

    Spark stops after the first JSON value and ignores trailing content, so the body is wrapped in
    an array and followed by a sentinel that is only reached if the body parses cleanly.
    Numbers are quoted first, because Spark would otherwise round them to doubles.
    """
    fields_ddl = ", ".join(f"{name} STRING" for name in field_names)
    quoted_body = f"""regexp_replace({body}, r'{_NUMERIC_MEMBER_PATTERN}', '$1"$2"')"""
    wrapped = f"""concat('[', {quoted_body}, ',{{"_end":', xxhash64({body}), '}}]')"""
    return f"from_json({wrapped}, 'ARRAY<STRUCT<{fields_ddl}, _end STRING>>', {_STRICT_JSON_OPTIONS})"


def is_json_object(documents: str, body: str) -> str:
    """Check that the body parsed by ``parse_json_documents`` is exactly one strict JSON object."""
    return (
        f"coalesce(size({documents}) = 2 AND get({documents}, 0) IS NOT NULL"
        f" AND get({documents}, 1)._end = string(xxhash64({body})), false)"
    )


def extract_json_values(documents: str, body: str, field_names: Sequence[str]) -> str:
    """Extract field values as text: strings unquoted, booleans as 1 or 0, null if null or missing.

    As text, true and "true" are indistinguishable, so a body with either is re-parsed as VARIANT.
    """
    field_values = f"array({', '.join(f'document.{name}' for name in field_names)})"
    variant_schema = ", ".join(f"{name} VARIANT" for name in field_names)
    typed_document = f"from_json({body}, '{variant_schema}')"
    is_boolean = "text IN ('true', 'false') AND schema_of_variant(value) = 'BOOLEAN'"
    normalized_values = (
        f"zip_with(texts, {let('document', typed_document, field_values)},"
        f" (text, value) -> IF({is_boolean}, IF(text = 'true', '1', '0'), text))"
    )
    raw_values = let("document", f"get({documents}, 0)", field_values)
    may_contain_boolean = (
        "array_contains(texts, 'true') OR array_contains(texts, 'false')"
    )
    return let(
        "texts", raw_values, f"IF({may_contain_boolean}, {normalized_values}, texts)"
    )


def is_form_encoded(body: str) -> str:
    """Check that a body is zero or more percent-encoded ``name=value`` pairs joined by ``&``."""
    return f"coalesce({body} NOT RLIKE r'{_MALFORMED_FORM_PATTERN}', false)"


def extract_form_values(body: str, field_names: Sequence[str]) -> str:
    """Extract and URL-decode the last value of each form field; null if it is empty or missing."""
    keys = "transform(pairs, pair -> try_url_decode(substring_index(pair, '=', 1)))"
    matched_pair = "get(pairs, int(array_position(keys, name)) - 1)"
    value = let(
        "pair",
        matched_pair,
        "nullif(try_url_decode(substr(pair, instr(pair, '=') + 1)), '')",
    )
    values = let(
        "keys", keys, f"transform({string_array(field_names)}, name -> {value})"
    )
    return let("pairs", f"reverse(split({body}, '&'))", values)


def parse_double(text: str) -> str:
    """Parse a decimal string as a double. Invalid input gives null, and overflow gives infinity."""
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS DOUBLE), NULL)"


def inf_to_null(number: str) -> str:
    """Replace an infinite double with null."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def to_exact_long(number: str, text: str) -> str:
    """Convert the ``number`` parsed from ``text`` to a long; null if it is fractional or overflows.

    The double may have lost its fractional part to rounding, so the original digits are checked.
    """
    fraction = rf"regexp_extract({text}, r'\.(\d*)')"
    exponent = rf"coalesce(try_cast(regexp_extract({text}, r'[eE](\S*)') AS DOUBLE), 0)"
    # The value equals its significant digits followed by n_zeros zeros.
    n_trailing_zeros = "length(digits) - length(trim(TRAILING '0' FROM digits))"
    n_zeros = f"{n_trailing_zeros} - length({fraction}) + {exponent}"
    integer_text = f"IF({number} < 0, '-', '') || btrim(digits, '0') || repeat('0', int({n_zeros}))"
    long_from_digits = (
        f"CASE WHEN btrim(digits, '0') = '' THEN 0 WHEN {n_zeros} < 0 THEN NULL"
        f" WHEN abs({number}) < {_MAX_EXACT_DOUBLE_INT} THEN bigint({number})"
        f" ELSE try_cast({integer_text} AS BIGINT) END"
    )
    digits = rf"replace(regexp_extract({text}, r'([\d.]+)'), '.')"
    return (
        f"CASE WHEN ({number} = rint({number}) AND abs({number}) <= 1e19) IS NOT TRUE THEN NULL"
        f" WHEN {text} = string(try_cast({number} AS BIGINT)) THEN bigint({number})"
        f" ELSE {let('digits', digits, long_from_digits)} END"
    )
