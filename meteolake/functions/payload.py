"""Decoding observation documents.

A message value is UTF-8 JSON.  Bytes that are not valid UTF-8 are replaced
by U+FFFD before parsing.  Parsing uses a fixed schema: a value of the wrong
JSON type becomes null while the rest of the document is kept (Spark's parser
would turn a number into text), and a value that is not one JSON object gives
null in every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.schemas import PAYLOAD_SCHEMA

PAYLOAD_COLUMNS = [f.name for f in PAYLOAD_SCHEMA.fields]


def decode_utf8(value: Column) -> Column:
    """Binary message value to text, replacing invalid UTF-8 sequences."""
    return F.make_valid_utf8(value.cast("string"))


def _strings_open(kind: T.DataType) -> T.DataType:
    """The type with every string left as the JSON value it is."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _strings_open(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_strings_open(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _strings_closed(value: Column, kind: T.DataType) -> Column:
    """A value parsed with ``_strings_open``: strings as text, other values in their place null."""
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if _strings_open(kind) == kind:
        return value
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: _strings_closed(item, kind.elementType))
    fields = [_strings_closed(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]
    return F.when(value.isNotNull(), F.struct(*fields))


def _only_object(text: Column, schema: T.StructType, get=lambda found: found) -> Column:
    """A one-element array with ``get`` of the text's object, or null if it is not exactly one.

    The text is parsed as the content of a JSON array: anything cut off, or
    anything after the object, then spoils the array or adds an element.  The
    lambda refers to the parsed value, so that the text is parsed once.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))
    return F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 1, get(found[0])))


def payload_fields(text: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """The payload of JSON text as the columns of ``schema``.

    A generator over a one-element array: the document is parsed once per
    row.  (Selecting each field of a ``from_json`` struct lets the optimizer
    split the parse into one pruned parse per field, and a filter on ``cod``
    would parse a further time.)  A row whose text is not one complete JSON
    object gets nulls in every field; no row is dropped.
    """
    return F.inline(_only_object(text, _strings_open(schema), lambda found: _strings_closed(found, schema)))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object; never null."""
    probe = T.StructType([T.StructField("cod", T.StringType())])
    return F.coalesce(F.get(F.transform(_only_object(text, probe), lambda found: found.isNotNull()), F.lit(0)),
                      F.lit(False))


def top_level_text(text: Column, field: str) -> Column:
    """A top-level field as text (strings lose their quotes); null if the text is not one JSON object."""
    schema = T.StructType([T.StructField(field, T.StringType())])
    return F.get(_only_object(text, schema, lambda found: found.getField(field)), F.lit(0))
