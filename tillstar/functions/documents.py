"""Strict parsing of JSON documents stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'

# Maps a value's first character to its JSON type, after strings are prefixed with 's'.
_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_document(body: Column, data_type: str) -> Column:
    """Parse the body as ``data_type``; return null unless it is exactly one valid JSON document.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    body is wrapped in an array inside an envelope object. It is accepted only if it is the array's
    sole element and the parser reaches the checksum field that follows.
    """
    checksum = F.hash(body)
    wrapped = F.concat(
        F.lit('{"values":['),
        body,
        F.lit('],"checksum":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        wrapped, f"values array<{data_type}>, checksum int", _STRICT_JSON_OPTIONS
    )

    def unwrap_envelope(envelope: Column) -> Column:
        is_valid = (envelope["checksum"] == checksum) & (
            F.size(envelope["values"]) == 1
        )
        return F.when(is_valid, envelope["values"][0])

    # Bind the document to a lambda argument so it is parsed once, not once per field access.
    return F.transform(F.array(parsed), unwrap_envelope)[0]


def field_types(body: Column) -> Column:
    """Return the top-level fields of a JSON object as an array of ``(field_name, json_type)``.

    For duplicate keys, the last value is used.
    """
    prefixed_json = F.regexp_replace(body, _STRING_TOKEN, '"s$1"')

    def describe_field(field: Column) -> Column:
        name, value = field["key"], field["value"]
        json_type = F.when(value.isNull(), "null")
        for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
            json_type = json_type.when(value.startswith(first_char), type_name)
        return F.struct(
            F.substr(name, F.lit(2)).alias("field_name"),
            json_type.otherwise("number").alias("json_type"),
        )

    def deduplicate_by_key(fields: Column) -> Column:
        keys = fields["key"]
        return F.filter(
            fields, lambda field, i: F.array_position(keys, field["key"]) == i + 1
        )

    reversed_entries = F.reverse(
        F.map_entries(F.from_json(prefixed_json, "map<string,string>"))
    )
    return F.transform(
        F.transform(F.array(reversed_entries), deduplicate_by_key)[0], describe_field
    )
