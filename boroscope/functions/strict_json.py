"""Parse text that must be exactly one JSON value.

Spark's JSON readers stop after the first value, so a line with two records, or a record with
trailing garbage, would be accepted as one valid record. To detect this, the text is wrapped in an
array and followed by a sentinel marker. The text is a single complete value only if the marker is
parsed as the second of two elements. This needs just one ``from_json`` pass.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Random tokens, so input data cannot collide with them accidentally or maliciously.
_MARKER, _ERROR, _SHIELD = (f"_{secrets.token_hex(12)}" for _ in range(3))
_VALUES_FIELD = "_wrapped_values"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}
_MAX_EXTRACT_DEPTH = 32
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches numbers that Spark would round-trip through a double, or whose sign it would drop.
_LOSSY_NUMBER_PATTERN = (
    r"(?=-0|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"
)


class StrictJsonParser:
    """Parses a JSON object (as a struct or a map) or an array of objects.

    Store the result of ``parse`` in its own column and pass that column to ``is_valid`` and
    ``value``, so the text is parsed only once.
    """

    def __init__(self, schema: StructType | MapType | ArrayType):
        self._is_array = isinstance(schema, ArrayType)
        record_type: DataType = schema.elementType if self._is_array else schema
        if isinstance(record_type, StructType):
            record_type = StructType(list(record_type.fields)).add(
                _MARKER, BooleanType()
            )
        value_type = ArrayType(record_type) if self._is_array else record_type
        self._schema = (
            StructType()
            .add(_VALUES_FIELD, ArrayType(value_type))
            .add(_ERROR, StringType())
        )

    def parse(self, text: Column | str) -> Column:
        """Parse the text into an intermediate struct to pass to ``is_valid`` and ``value``."""
        marker = (
            f'[{{"{_MARKER}":true}}]' if self._is_array else f'{{"{_MARKER}":true}}'
        )
        wrapped = concat(lit(f'{{"{_VALUES_FIELD}":['), text, lit(f",{marker}]}}"))
        return from_json(wrapped, self._schema, _PARSER_OPTIONS)

    def is_valid(self, parsed: Column) -> Column:
        """Check whether the text was exactly one value matching the schema. Never null."""
        value = self.value(parsed)
        marker = get(parsed[_VALUES_FIELD], 1)
        is_well_formed = (
            parsed[_ERROR].isNull()
            & (size(parsed[_VALUES_FIELD]) == 2)
            & value.isNotNull()
        )
        if self._is_array:
            is_well_formed = is_well_formed & forall(value, isnotnull)
            marker = get(marker, 0)
        return coalesce(is_well_formed & marker[_MARKER].isNotNull(), lit(False))

    @staticmethod
    def value(parsed: Column) -> Column:
        """Return the parsed value, which is meaningful only where ``is_valid`` is true."""
        return get(parsed[_VALUES_FIELD], 0)


def extract_first_objects(json_array: Column, count: Column) -> Column:
    """Extract the first ``count`` objects from a valid JSON array of objects, as strings.

    Objects are extracted verbatim, except that line breaks become spaces. If they are nested too
    deeply for the regex, this falls back to Spark's JSON reader, which preserves the values but
    reserializes them with its own whitespace and escaping.
    """
    object_pattern = "(?!)"
    for _ in range(_MAX_EXTRACT_DEPTH):
        object_pattern = rf'\{{(?:[^{{}}"]++|{_STRING_PATTERN}|{object_pattern})*+\}}'
    single_line = replace(replace(json_array, lit("\n"), lit(" ")), lit("\r"), lit(" "))
    extracted = regexp_extract_all(
        single_line, lit(rf"\G[\s,\[]++({object_pattern})"), 1
    )
    reserialized = transform(
        from_json(escape_numbers(json_array), "array<string>"), unescape_numbers
    )
    extracted_if_complete = F.filter(
        array(extracted), lambda objects: size(objects) >= count
    )
    return F.slice(coalesce(get(extracted_if_complete, 0), reserialized), 1, count)


def has_lossy_number(text: Column) -> Column:
    """Check whether JSON text may contain a number that Spark reformats when read as a string.

    ``1e3`` would become ``1000.0``, and ``12345678.5`` ``1.23456785E7``. Integers are safe.
    """
    return text.rlike(rf"[:,\[]\s*+{_LOSSY_NUMBER_PATTERN}")


def escape_numbers(text: Column) -> Column:
    """Wrap every lossy number in valid JSON text, at any depth, in a token-delimited string."""
    skip_pattern = (
        rf'(?:[^"\d-]++|{_STRING_PATTERN}|(?!{_LOSSY_NUMBER_PATTERN})[\d.eE+-]++)*+'
    )
    return regexp_replace(
        text,
        rf"\G({skip_pattern})({_LOSSY_NUMBER_PATTERN})",
        f'$1"{_SHIELD}$2{_SHIELD}"',
    )


def unescape_numbers(text: Column) -> Column:
    """Restore numbers escaped by ``escape_numbers`` to their original representation."""
    restored = regexp_replace(text, rf'"?{_SHIELD}([\d.eE+-]++){_SHIELD}"?', "$1")
    return when(text.contains(_SHIELD), restored).otherwise(text)
