"""Column expressions that turn one JSON log line into typed log fields.

A line is parsed once with ``from_json`` into a struct whose nine log fields
are VARIANT values.  A variant keeps the JSON type of each value, so a single
parse tells an absent key (SQL NULL) from an explicit ``null`` (variant null),
a quoted number from a number and an integer from a fraction.  Every parse
mode below is a predicate over that struct plus the list of the line's keys.

Three modes are supported:

* ``open``: strict JSON, keys among the nine log keys, absent keys and nulls
  load as null, values of the declared JSON kind.
* ``exact``: ``open`` with all nine keys present and only ``lat``/``lng`` null.
* ``lenient``: single quotes allowed, unknown keys ignored, integers may be
  quoted, every field but ``lat``/``lng`` must end non-null.

Common to all: surrounding white space and text after the closing brace are
accepted, a repeated key keeps its last value, and blank lines, ``null``,
arrays, scalars and truncated text are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.schemas import COORDINATE_FIELDS, INTEGER_FIELDS, LOG_FIELDS, TEXT_FIELDS

MODES = ("open", "exact", "lenient")

_CORRUPT = "_loglens_unparsed_text"

# Scalar type names that schema_of_variant reports for JSON numbers.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# An integer written as text, as the lenient mode accepts it.
_INTEGER_TEXT = r"^-?[0-9]+$"
# A decimal number written as text, accepted for coordinates in lenient mode.
_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def _raw_schema() -> str:
    fields = ", ".join(f"`{name}` VARIANT" for name in LOG_FIELDS)
    return f"{fields}, `{_CORRUPT}` STRING"


def raw_record(line: Column, single_quotes: bool) -> Column:
    """Parse a line into a struct of nine VARIANT fields plus a corrupt marker.

    The struct is NULL for a blank line; its corrupt-record field is set when the
    text is not one JSON object.
    """
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT,
        "allowSingleQuotes": "true" if single_quotes else "false",
        "allowNonNumericNumbers": "false",
        "allowUnquotedFieldNames": "false",
        "allowComments": "false",
        "allowNumericLeadingZeros": "false",
        "allowBackslashEscapingAnyCharacter": "false",
        "allowUnquotedControlChars": "false",
    }
    return F.from_json(line, _raw_schema(), options)


def parsed_cleanly(raw: Column) -> Column:
    """Whether a raw record came from one JSON object (not blank, not malformed)."""
    return raw.isNotNull() & raw[_CORRUPT].isNull()


def line_keys(line: Column) -> Column:
    """Top-level keys of a JSON object line, repeats included; NULL if not an object."""
    return F.json_object_keys(line)


def _kind(raw: Column, name: str) -> Column:
    return F.schema_of_variant(raw[name])


def _absent(raw: Column, name: str) -> Column:
    return raw[name].isNull()


def _null_or_absent(raw: Column, name: str) -> Column:
    return raw[name].isNull() | F.is_variant_null(raw[name])


def _is_string(raw: Column, name: str) -> Column:
    return _kind(raw, name) == F.lit("STRING")


def _is_integer(raw: Column, name: str) -> Column:
    return _kind(raw, name).isin(*_INTEGER_TYPES)


def _is_number(raw: Column, name: str) -> Column:
    return _kind(raw, name).rlike(_NUMBER_PATTERN)


def _is_scalar(raw: Column, name: str) -> Column:
    return ~_kind(raw, name).rlike(r"^(OBJECT|ARRAY)")


def _is_object(raw: Column) -> Column:
    return raw.isNotNull() & raw[_CORRUPT].isNull()


def _as_text(raw: Column, name: str) -> Column:
    return F.try_variant_get(raw[name], "$", "string")


def _as_double(raw: Column, name: str) -> Column:
    return F.try_variant_get(raw[name], "$", "double")


def _as_long(raw: Column, name: str) -> Column:
    return F.try_variant_get(raw[name], "$", "bigint")


def open_ok(raw: Column, keys: Column) -> Column:
    """The line is one strict JSON object of known keys with values of the declared kinds."""
    known = F.array(*[F.lit(name) for name in LOG_FIELDS])
    checks = [_is_object(raw), keys.isNotNull(), F.size(F.array_except(keys, known)) == 0]
    for name in TEXT_FIELDS:
        checks.append(_null_or_absent(raw, name) | _is_string(raw, name))
    for name in COORDINATE_FIELDS:
        checks.append(_null_or_absent(raw, name) | _is_number(raw, name))
    for name in INTEGER_FIELDS:
        checks.append(_null_or_absent(raw, name) | _is_integer(raw, name))
    return _all(checks)


def exact_ok(raw: Column, keys: Column) -> Column:
    """``open_ok`` with all nine keys present and only the coordinates null."""
    checks = [open_ok(raw, keys)]
    for name in LOG_FIELDS:
        if name in COORDINATE_FIELDS:
            checks.append(~_absent(raw, name))
        else:
            checks.append(~_null_or_absent(raw, name))
    return _all(checks)


def lenient_ok(raw: Column) -> Column:
    """One JSON object whose fields, after coercion, are non-null but for the coordinates."""
    checks = [_is_object(raw)]
    for name in TEXT_FIELDS:
        checks.append(~_null_or_absent(raw, name) & _is_scalar(raw, name))
    for name in INTEGER_FIELDS:
        checks.append(_lenient_long(raw, name).isNotNull())
    for name in COORDINATE_FIELDS:
        checks.append(_null_or_absent(raw, name) | _lenient_double(raw, name).isNotNull())
    return _all(checks)


def loadable(raw: Column) -> Column:
    """One JSON object with every field of its own JSON kind; integers may be quoted, only coordinates null or absent."""
    checks = [_is_object(raw)]
    checks += [_is_string(raw, name) for name in TEXT_FIELDS]
    checks += [_lenient_long(raw, name).isNotNull() for name in INTEGER_FIELDS]
    checks += [_null_or_absent(raw, name) | _is_number(raw, name) for name in COORDINATE_FIELDS]
    return _all(checks)


def _lenient_long(raw: Column, name: str) -> Column:
    text = _as_text(raw, name)
    return (
        F.when(_is_integer(raw, name), _as_long(raw, name))
        .when(_is_string(raw, name) & text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
    )


def _lenient_double(raw: Column, name: str) -> Column:
    text = _as_text(raw, name)
    return (
        F.when(_is_number(raw, name), _as_double(raw, name))
        .when(_is_string(raw, name) & text.rlike(_NUMBER_TEXT), text.try_cast("double"))
    )


def typed_fields(raw: Column, mode: str, fields=LOG_FIELDS) -> list[Column]:
    """Typed log columns extracted from a raw record, valid once the mode's check passed.

    The checks fix each value's JSON kind, so the extraction itself is a plain cast.
    """
    out = []
    for name in fields:
        if name in TEXT_FIELDS:
            value = _as_text(raw, name)
        elif name in INTEGER_FIELDS:
            value = _lenient_long(raw, name) if mode == "lenient" else _as_long(raw, name)
        else:
            value = _lenient_double(raw, name) if mode == "lenient" else _as_double(raw, name)
        out.append(value.alias(name))
    return out


def mode_ok(raw: Column, keys: Column | None, mode: str) -> Column:
    if mode == "open":
        return open_ok(raw, keys)
    if mode == "exact":
        return exact_ok(raw, keys)
    if mode == "lenient":
        return lenient_ok(raw)
    raise ValueError(f"unknown parse mode {mode!r}; expected one of {MODES}")


def needs_keys(mode: str) -> bool:
    """Whether the mode must see the line's key list (to reject unknown keys)."""
    return mode in ("open", "exact")


def key_present(keys: Column, name: str) -> Column:
    return F.array_contains(keys, F.lit(name))


def _all(checks: list[Column]) -> Column:
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    # A NULL anywhere means the check could not pass.
    return F.coalesce(out, F.lit(False))
