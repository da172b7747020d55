"""JSON encoding and decoding of message payloads.

Decoding uses ``from_json`` in its permissive mode with partial results: keys
match exactly, unknown keys are ignored, an absent key, JSON null or a value of
the wrong type gives NULL for that field only, and text that is not one whole
JSON object gives a row of NULLs.

``from_json`` turns any value into text and numbers into times.  Text and time
fields that look like another JSON value are therefore looked up by type, which
few messages need.

``from_json`` itself stops at the end of the first value and ignores what
follows.  Texts are therefore parsed as the only element of an array: text after
the value, or a second value, then breaks the array or adds an element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, TimestampType

#: Timestamps in published JSON keep milliseconds and carry their zone.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
#: Single quotes and NaN are not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Text that a value of another type than string can have been.
NOT_A_STRING = r"(?s)^(?:-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|[\[{].*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only_value(payload: Column | str, kind: DataType) -> Column:
    """The text's value if it holds exactly one, else NULL."""
    # The line break ends a comment-like rest without hiding the bracket.
    wrapped = F.concat(F.lit("["), _col(payload).cast("string"), F.lit("\n]"))
    values = F.from_json(wrapped, ArrayType(kind), STRICT)
    return F.when(F.size(values) == 1, values[0])


def string_field(payload: Column | str, field: str, text: Column) -> Column:
    """``text``, read from a field of a JSON object, or NULL if the value there is no JSON string."""
    value = F.try_variant_get(F.try_parse_json(_col(payload).cast("string")), f"$.{field}", "variant")
    return F.when(~text.rlike(NOT_A_STRING) | (F.schema_of_variant(value) == "STRING"), text)


def decode_json(payload: Column | str, schema: StructType | str, any_as_text: bool = False) -> Column:
    """Parse a JSON text (or UTF-8 bytes) column into a struct of ``schema``.

    With ``any_as_text``, text fields take numbers and other values as they are written.
    """
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    as_text = [f.name for f in schema if isinstance(f.dataType, (StringType, TimestampType))]
    if any_as_text or not as_text:
        return _only_value(payload, schema)
    read = StructType([StructField(f.name, StringType()) if f.name in as_text else f for f in schema])

    def typed(row: Column) -> Column:
        fields = []
        for f in schema:
            value = row.getField(f.name)
            if f.name in as_text:
                value = string_field(payload, f.name, value)
            fields.append((value.try_cast(f.dataType) if isinstance(f.dataType, TimestampType) else value).alias(f.name))
        return F.when(row.isNotNull(), F.struct(*fields))

    # A list of one keeps the parsed row, so that it is parsed once for all fields.
    return F.transform(F.array(_only_value(payload, read)), typed)[0]


def encode_json(df: DataFrame, name: str = "value", key: str | None = None) -> DataFrame:
    """Pack every column of ``df`` into one JSON text column.

    NULL fields are left out of the object; timestamps keep milliseconds.
    With ``key``, that column's text is also returned as ``key``, so a topic
    keeps every message of one key in one partition, in order.
    """
    packed = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    value = F.to_json(packed, {"timestampFormat": JSON_TIMESTAMP_FORMAT}).alias(name)
    if key is None:
        return df.select(value)
    return df.select(F.col(f"`{key}`").cast("string").alias("key"), value)


def json_array_elements(payload: Column | str, field: str | None = None) -> Column:
    """The elements of a JSON array as JSON texts; NULL if it is not one array.

    With ``field``, the array is that field of a JSON object.  Objects keep their text
    as written; a JSON null is the text ``null`` and a JSON string keeps its quotes.
    """
    texts = ArrayType(StringType())
    elements = _only_value(payload, StructType([StructField(field, texts)]) if field else texts)
    parsed = F.try_parse_json(_col(payload).cast("string"))
    if field:
        elements, parsed = elements.getField(field), F.try_variant_get(parsed, f"$.{field}", "variant")

    # Only pages with other elements than objects need the elements' types.
    typed = F.zip_with(
        elements,
        parsed.cast("array<variant>"),
        lambda text, value: F.when(F.schema_of_variant(value) == "STRING", F.to_json(value)).otherwise(
            F.coalesce(text, F.lit("null"))
        ),
    )
    return F.when(F.forall(elements, lambda e: F.coalesce(e.startswith("{"), F.lit(False))), elements).otherwise(typed)


def json_object_unreadable(payload: Column | str) -> Column:
    """True when the text does not parse as one JSON object."""
    return _only_value(payload, StructType([StructField("any", StringType())])).isNull()
