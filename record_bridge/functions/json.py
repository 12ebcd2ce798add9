"""JSON columns: decoding messages into records and rendering documents and envelopes.

All of it runs in the JVM (``from_json`` / ``to_json``), inside whole-stage
code generation; no row crosses into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from record_bridge.functions.text import _col

# JSON's insignificant white space.
JSON_WHITE_SPACE = " \t\n\r"


def is_blank(c: Column | str) -> Column:
    """True for an empty message or one made only of JSON white space."""
    return F.btrim(_col(c), F.lit(JSON_WHITE_SPACE)) == ""


# Strict JSON: no single quotes and no NaN or Infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read; a plain projection could be merged into them and repeated."""
    return df.withColumn(name, F.explode(F.array(value)))


def _wrapped(message: str) -> tuple[Column, Column, Column]:
    """The message inside an object ``r`` with its hash behind it, the hash, and whether the message is an array.

    A message that is no array becomes an array of one. The readers stop at the end of the first value; text after the
    message breaks the wrapping, adds an element or hides the hash.
    """
    text = F.col(message)
    mark = F.xxhash64(text)
    is_array = F.btrim(text, F.lit(JSON_WHITE_SPACE)).startswith("[")
    opened, closed = F.when(is_array, '{"r":[').otherwise('{"r":[['), F.when(is_array, '],"mark":').otherwise(']],"mark":')
    return F.concat(opened, text, closed, mark, F.lit("}")), mark, is_array


def with_records(df: DataFrame, message: str, schema: T.StructType, name: str) -> DataFrame:
    """Add ``name``: the records of ``schema`` that column ``message`` carries, as an array.

    An object gives one record and a top-level array one record per element;
    text that is not valid JSON gives null. Field names match exactly, other
    fields are ignored, and a field that does not convert to its type is null
    while the rest of the record is kept.

    Each message is parsed once.
    """
    read = F.col("__read")
    wrapped, mark, is_array = _wrapped(message)
    df = _computed(df, "__read", F.from_json(wrapped, f"r array<array<{schema.simpleString()}>>, mark bigint", _STRICT))
    records = read["r"][0]
    whole = (read["mark"] == mark) & (F.size(read["r"]) == 1)
    alone = is_array | ((F.size(records) == 1) & records[0].isNotNull())
    return df.withColumn(name, F.when(whole & alone, records)).drop("__read")


def with_items(df: DataFrame, message: str, name: str) -> DataFrame:
    """Add ``name``: the message as a ``variant`` array, of its elements if it is one, otherwise of itself; null if it isn't valid JSON."""

    def part(path: str, dtype: str = "variant") -> Column:
        return F.try_variant_get("__read", path, dtype)

    wrapped, mark, is_array = _wrapped(message)
    df = _computed(df, "__read", F.try_parse_json(wrapped))
    whole = (part("$.mark", "long") == mark) & part("$.r[1]").isNull() & (is_array | part("$.r[0][1]").isNull())
    return df.withColumn(name, F.when(whole, part("$.r[0]"))).drop("__read")


def decode_messages(
    df: DataFrame,
    message: str,
    schema: T.StructType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per record carried by the messages in column ``message``.

    Blank messages give no row, ``[]`` gives no row, malformed text gives one
    row whose fields are all null. ``keep`` names columns copied onto every
    record of a message (for example its key and score).
    """
    read = with_records(df.where(~is_blank(message)), message, schema, "__records")
    records = F.coalesce("__records", F.array(F.lit(None).cast(schema)))
    exploded = read.select(*[F.col(k) for k in keep], F.explode(records).alias("__record"))
    return exploded.select(*[F.col(k) for k in keep], *[F.col(f"__record.{f.name}").alias(f.name) for f in schema])


def json_body(*cols: Column | str) -> Column:
    """Compact JSON of the given columns as one object, nulls written out.

    Keys follow the column order; strings are escaped only where JSON requires.
    """
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})


def json_line(*cols: Column | str) -> Column:
    """Compact JSON of the given columns as one object, null fields left out at every level."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "true"})
