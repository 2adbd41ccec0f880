"""Probing schemaless JSON payloads without a declared schema.

Payloads are parsed once into a variant; fields are then read by a name that
may itself come from data (a config row), so 19-digit ids stay exact text.
"""

from __future__ import annotations

import re
from json import JSONDecoder
from json.decoder import scanstring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace JSON allows before a value.
_OBJECT_START = r"\A[ \t\r\n]*\{"
_BLANK = re.compile(r"[ \t\r\n]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


_DECODER = JSONDecoder(parse_float=str, parse_int=str, parse_constant=_no_constant)


def parse_payload(text: Column) -> Column:
    """Variant of the JSON text, or null when it is not exactly one JSON value.

    The parser ignores what follows the first value. So the text is parsed as
    the first element of an array whose second is the text's own hash, which
    is found there only if the text is one whole value.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = lambda p: F.when(F.try_variant_get(p, "$[1]", "bigint") == mark, F.try_variant_get(p, "$[0]", "variant"))
    return F.transform(F.array(pair), whole)[0]  # bound to a variable, so that the text is parsed once


def is_json_object(text: Column, parsed: Column | None = None) -> Column:
    """True when the text parses as one JSON object; false otherwise (never null)."""
    parsed = parse_payload(text) if parsed is None else parsed
    return F.coalesce(parsed.isNotNull() & text.rlike(_OBJECT_START), F.lit(False))


def json_member(parsed: Column, name: Column | str) -> Column:
    """The member called ``name`` as a variant; a path cannot hold every name, a map key can."""
    name = F.lit(name) if isinstance(name, str) else name
    by_path = F.try_variant_get(parsed, F.concat(F.lit("$['"), F.replace(name, F.lit("'"), F.lit("")), F.lit("']")), "variant")
    by_key = F.try_variant_get(parsed, F.lit("$"), "map<string,variant>")[name]
    return F.when(F.contains(name, F.lit("'")), by_key).otherwise(by_path)


def json_field_present(parsed: Column, name: Column | str) -> Column:
    """True when the object has a member called ``name`` (JSON null included)."""
    return json_member(parsed, name).isNotNull()


def json_field_is_null(parsed: Column, name: Column | str) -> Column:
    """True when the member exists and holds JSON null."""
    return F.is_variant_null(json_member(parsed, name))


def json_field_text(parsed: Column, name: Column | str) -> Column:
    """Member value as text: strings unquoted, numbers exact, null when absent or JSON null."""
    return F.try_variant_get(json_member(parsed, name), F.lit("$"), "string")


def json_field_integer_text(parsed: Column, name: Column | str) -> Column:
    """Text of a member that is a string or a number written without fraction or exponent; else null."""
    return integer_text(json_member(parsed, name))


def integer_text(member: Column) -> Column:
    """Text of a variant that is a string or a number written without fraction or exponent; else null."""
    return F.when(F.schema_of_variant(member).isin("BIGINT", "STRING"), F.try_variant_get(member, F.lit("$"), "string"))


def _utf8(text: str) -> str:
    """``text`` with a question mark for each half of a surrogate pair that an escape left alone, as in the JVM."""
    return text.encode("utf-8", "replace").decode("utf-8")


def _members_as_written(text: str) -> dict[str, str | None] | None:
    """The top-level members of a JSON object, or None if the text is not exactly one."""
    blank = lambda at: _BLANK.match(text, at).end()
    found: dict[str, str | None] = {}
    try:
        at = blank(0)
        more = text[at] == "{" and text[blank(at + 1)] != "}"
        closing = at if more else blank(at + 1)
        if text[at] != "{":
            return None
        while more:
            at = blank(at + 1)  # after the brace or a comma
            if text[at] != '"':
                return None
            name, at = scanstring(text, at + 1, True)
            at = blank(at)
            begin = blank(at + 1)
            value, end = _DECODER.raw_decode(text, begin)
            closing = blank(end)
            if text[at] != ":" or text[closing] not in ",}":
                return None
            found[_utf8(name)] = _utf8(value) if text[begin] == '"' else None if value is None else text[begin:end]
            at, more = closing, text[closing] == ","
        return found if blank(closing + 1) == len(text) else None
    except (ValueError, IndexError, RecursionError):  # cut off, no JSON, or nested too deeply
        return None


@F.arrow_udf(T.MapType(T.StringType(), T.StringType()))
def json_members(texts: pa.Array) -> pa.Array:
    """Top-level members of a JSON object as a map of texts: strings unescaped, all else exactly as written.

    A null member is null; of a repeated name the last counts. The map is null where the text is not one JSON object. The
    built-in JSON functions write numbers and nested values anew (1.50 as 1.5), so this one reads the text itself.
    """
    found = (None if text is None else _members_as_written(text) for text in texts.to_pylist())
    return pa.array([None if x is None else list(x.items()) for x in found], pa.map_(pa.string(), pa.string()))


def is_delete_payload(text: Column, parsed: Column | None = None) -> Column:
    """True iff the text is a JSON object whose ``__op`` member is ``d`` or ``D``."""
    parsed = parse_payload(text) if parsed is None else parsed
    op = json_field_text(parsed, "__op")
    return F.coalesce(is_json_object(text, parsed) & (F.lower(op) == F.lit("d")), F.lit(False))
