"""Strict parsing of text that must contain exactly one standard JSON object.

A plain ``from_json`` is too lenient to report why a payload is invalid. It returns null for missing
keys, JSON nulls and type mismatches alike, coerces the number 7 to the string "7", and ignores
trailing content. Values are therefore parsed as *tagged text*, which preserves their JSON type:

======================  ===================================
a string                a space, then its unescaped content
any other scalar        its JSON text, then a space
an array or an object   text that starts with its bracket
======================  ===================================

Spark's parser also rejects deeply nested values and very long keys. Input that might exceed these
limits is first rewritten into a form that is valid if and only if the original is.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from tripfold.schemas import TEXT, record

# JSON token patterns. For scalars, group 1 captures string content and group 2 any other literal.
_SPACE = r"[ \t\r\n]*+"
_LITERAL = r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|null|true|false)"
_SCALAR = rf'(?<!\\)(?:"((?:[^"\\]++|\\.)*+)"|{_LITERAL}(?!{_SPACE}:))'
_SCALAR_WITHOUT_ESCAPES = rf'(?:"([^"\\\x00-\x1f]*+)"|{_LITERAL})'

# In tagged text every scalar is a string. Flat list and object patterns capture the open bracket.
_CHARACTER = r'(?:[^"\\]|\\.)'
_CONTENT = r'(?:[^"\\]++|\\.)*+'
_ITEM = rf'{_SPACE}"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}})*+"{_SPACE}'
_FLAT_LIST = rf"(\[)(?:{_ITEM}(?:,{_ITEM})*+|{_SPACE})\]"
_FLAT_OBJECT = rf"(\{{)(?:{_ITEM}:{_ITEM}(?:,{_ITEM}:{_ITEM})*+|{_SPACE})\}}"

# Nesting depth and key length that are safely within the limits of Spark's parser.
_SAFE_DEPTH, _SAFE_KEY_CHARS = 900, 8_000
# Each extra nesting level costs one pass over the text. This budget covers any 64 KB input.
_MAX_SCANNED_CHARS = 1 << 31

_MARK = " "
_NULL = f"null{_MARK}"
_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def with_json_values(
    df: DataFrame, name: str, text: Column, keys: Sequence[str]
) -> DataFrame:
    """Add an array column of tagged values for the top-level ``keys``, with null for missing keys.

    The array is null unless the text is a single JSON object. Duplicate keys keep their last value.
    Objects with exactly these keys, in this order, are parsed several times faster than others.
    """
    schema = record(**{_MARK + key: TEXT for key in keys}, seal=TEXT)
    parsed = F.array(*(F.col("_object")[_MARK + key] for key in keys))
    values = F.when(F.col("_object").isNotNull(), parsed).otherwise(
        F.col("_usual_values")
    )
    return _parse_json_object(df, text, keys, schema).select(
        *df.columns, values.alias(name)
    )


def with_json_members(
    df: DataFrame, name: str, text: Column, expected_keys: Sequence[str]
) -> DataFrame:
    """Add an array column of all top-level members, as structs of ``key`` and tagged ``value``.

    The array is null unless the text is a single JSON object. Duplicate keys keep their last value.
    """
    fast_path_members = F.arrays_zip(F.lit(list(expected_keys)), "_usual_values")
    parsed = F.transform(
        _deduplicate_keys(_extract_members(F.col("_object"))),
        lambda member: member.withField("key", as_text(member["key"])),
    )
    members = F.coalesce(
        fast_path_members.cast("array<struct<key:string,value:string>>"), parsed
    )
    parsed_df = _parse_json_object(df, text, expected_keys, MapType(TEXT, TEXT))
    return parsed_df.select(*df.columns, members.alias(name))


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value: string, number, null, array, object or boolean."""
    return (
        F.when(value.startswith(_MARK), "string")
        .when(_is_number(value), "number")
        .when(is_json_null(value), "null")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("boolean")
    )


def is_json_null(value: Column) -> Column:
    """Check whether a tagged value is JSON ``null``."""
    return value == _NULL


def as_text(value: Column) -> Column:
    """Return the content of a tagged string, or null for any other type."""
    return F.when(value.startswith(_MARK), F.substr(value, F.lit(len(_MARK) + 1)))


def as_number(value: Column, kind: DataType) -> Column:
    """Cast a tagged number to ``kind``, else null. Integer types reject fractions and exponents."""
    return F.when(_is_number(value), value.try_cast(kind))


def _is_number(value: Column) -> Column:
    # The minus sign and the digits are the only first characters that sort into this range.
    return value.between("-", ":")


def _parse_json_object(
    df: DataFrame, text: Column, expected_keys: Sequence[str], schema: DataType
) -> DataFrame:
    """Parse one object into ``_usual_values`` if it has the expected layout, else ``_object``.

    To detect trailing content, the object is parsed as the first element of an array that ends in a
    sentinel. The input cannot spoof the sentinel, because all of its own keys are tagged.
    """
    fallback_text = F.when(F.isnull("_usual_values"), text)
    tagged = F.regexp_replace(fallback_text, _SCALAR, f'"$2{_MARK}$1"')
    truncated = _truncate_to_parser_limits(F.col("_marked"))
    wrapped = F.concat(F.lit('{"items":['), truncated, F.lit(',{"seal":""}]}'))
    envelope_schema = record(items=ArrayType(schema), broken=TEXT)
    is_single_object = (
        F.isnull("_parsed.broken") & F.get("_parsed.items", 1)["seal"].isNotNull()
    )
    return (
        df.withColumn(
            "_usual_values", _extract_fixed_layout_values(text, expected_keys)
        )
        .withColumn("_marked", tagged)
        .withColumn("_parsed", F.from_json(wrapped, envelope_schema, _STANDARD_JSON))
        .withColumn("_object", F.when(is_single_object, F.get("_parsed.items", 0)))
    )


def _truncate_to_parser_limits(tagged: Column) -> Column:
    """Rewrite tagged text to fit the parser's nesting depth and key length limits.

    Each pass replaces every valid flat list or object with a string holding its opening bracket. An
    oversized key is moved into a ``key`` member, followed by a ``value`` member holding its value.
    """

    def collapse_level(text: Column, _: Column) -> Column:
        flat_pattern = rf"(?<=.)(?:{_FLAT_LIST}|{_FLAT_OBJECT})(?!{_SPACE}:)"
        return F.regexp_replace(text, rf'(?s)"({_CONTENT})"|{flat_pattern}', '"$1$2$3"')

    passes = F.least(
        _depth(tagged) - _SAFE_DEPTH, F.floor(_MAX_SCANNED_CHARS / F.length(tagged))
    )
    levels = F.array_repeat(F.lit(0), passes.cast("int"))
    collapsed = F.aggregate(levels, F.ltrim(tagged, F.lit(" \t\r\n")), collapse_level)
    safe_token = (
        rf'[^"]++|"{_CONTENT}"(?!{_SPACE}:)|"{_CHARACTER}{{0,{_SAFE_KEY_CHARS}}}+"'
    )
    rewritten = F.regexp_replace(
        collapsed, rf'\G((?:{safe_token})*+)("{_CONTENT}")', '$1"key":$2,"value"'
    )
    return F.when(F.octet_length(tagged) > 2 * _SAFE_DEPTH, rewritten).otherwise(tagged)


def _depth(tagged: Column) -> Column:
    """Return the maximum nesting depth of brackets outside strings, assuming they are balanced."""
    outside_strings = F.regexp_replace(tagged, f'"{_CONTENT}"', "")
    brackets = F.regexp_extract_all(outside_strings, F.lit(r"[\[\]{}]"), 0)

    def update_max_depth(depth: Column, bracket: Column) -> Column:
        return F.when(bracket.isin("[", "{"), depth + 1).otherwise(
            F.greatest(depth - 1, F.lit(0))
        )

    return F.aggregate(F.reverse(brackets), F.lit(0), update_max_depth)


def _extract_fixed_layout_values(text: Column, keys: Sequence[str]) -> Column:
    """Extract tagged values from a flat object with exactly ``keys``, in order, and no escapes."""
    members = [
        _SPACE.join(["", f'"{re.escape(key)}"', ":", _SCALAR_WITHOUT_ESCAPES, ""])
        for key in keys
    ]
    pattern = rf"\A{_SPACE}\{{{','.join(members)}\}}{_SPACE}\z"
    replacement = "\n".join(
        f"${2 * n + 2}{_MARK}${2 * n + 1}" for n in range(len(keys))
    )
    return F.split(F.nullif(F.regexp_replace(text, pattern, replacement), text), "\n")


def _extract_members(parsed: Column) -> Column:
    """Return the entries of a parsed map, with oversized keys restored."""
    entries = F.map_entries(parsed)

    def restore_key(entry: Column, index: Column) -> Column:
        long_key = F.when(
            entry["key"] == "value", F.get(F.map_values(parsed), index - 1)
        )
        return entry.withField("key", F.coalesce(long_key, entry["key"]))

    return F.filter(
        F.transform(entries, restore_key), lambda entry: entry["key"] != "key"
    )


def _deduplicate_keys(entries: Column) -> Column:
    """Keep the last entry for each key, since a parsed map retains duplicate keys."""
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )
