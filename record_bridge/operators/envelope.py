"""Envelope operators: bind records to a type, wrap them, append errors, split and unwrap.

Every function here is a lazy DataFrame transformation. Columns that are not
part of the envelope (for example the source file and line of a record) are
carried through untouched, so reports can trace an envelope to its origin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from record_bridge.functions.text import parse_int32
from record_bridge.model import ADMINISTRATIVE, BRANCH_ERROR, INSURANCE_ERROR, EnvelopeModel

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def conform_column(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert one column to ``target``; bad values become null instead of failing.

    Text bound for a 32-bit integer follows :func:`parse_int32`; other
    conversions use ``try_cast``. Text bound for text is copied unchanged.
    """
    if source == target:
        return c
    if isinstance(target, T.IntegerType):
        if isinstance(source, _INTEGRAL):
            return c.try_cast(target)
        return parse_int32(c.cast("string"))
    return c.try_cast(target)


def conform_schema(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name, whatever the column order.

    Each field is converted with :func:`conform_column`; columns that are not
    in ``schema`` are dropped unless named in ``keep``. A missing column is an
    error rather than a column of nulls.
    """
    present = set(df.columns)
    missing = [f.name for f in schema if f.name not in present] + [k for k in keep if k not in present]
    if missing:
        raise ValueError(f"cannot bind to {schema.simpleString()}: missing column(s) {missing}; found {df.columns}")
    cols = [
        conform_column(_quoted(f.name), df.schema[f.name].dataType, f.dataType).alias(f.name) for f in schema
    ]
    return df.select(*cols, *[_quoted(k) for k in keep])


def init_envelope(records: DataFrame, model: EnvelopeModel = ADMINISTRATIVE, keep: Sequence[str] = ()) -> DataFrame:
    """Wrap each conformed record in an envelope with empty slots and an empty error list."""
    record = F.struct(*[_quoted(f.name) for f in model.input_schema]).cast(model.input_schema)
    return records.select(
        record.alias(model.input_column),
        *[F.lit(None).cast(s.schema).alias(s.name) for s in model.slots],
        F.array().cast(model.errors_type).alias(model.errors_column),
        *[_quoted(k) for k in keep],
    )


def error_entry(description: str, model: EnvelopeModel = ADMINISTRATIVE) -> Column:
    return F.array(F.struct(F.lit(description).alias(model.error_field)).cast(model.error_type))


def append_error(
    env: DataFrame, failed: Column, description: str, model: EnvelopeModel = ADMINISTRATIVE
) -> DataFrame:
    """Append ``description`` to the end of the error list on rows where ``failed`` holds.

    Earlier errors are kept in order and an equal error is appended again,
    never merged.
    """
    errors = F.col(model.errors_column)
    appended = F.when(failed, F.concat(errors, error_entry(description, model))).otherwise(errors)
    return env.withColumn(model.errors_column, appended)


def filter_errors(env: DataFrame, model: EnvelopeModel = ADMINISTRATIVE) -> DataFrame:
    """Envelopes with at least one error, whole: these are the dead letters."""
    return env.where(F.size(model.errors_column) > 0)


def filter_successes(env: DataFrame, model: EnvelopeModel = ADMINISTRATIVE) -> DataFrame:
    """Envelopes whose error list is empty."""
    return env.where(F.size(model.errors_column) == 0)


def project_document(env: DataFrame, model: EnvelopeModel = ADMINISTRATIVE, keep: Sequence[str] = ()) -> DataFrame:
    """Unwrap error-free envelopes into documents made of their slots.

    An empty slot on an error-free envelope means a translator was left out of
    the chain; the job then fails with a message naming the slot instead of
    emitting an incomplete document.
    """
    cols = []
    for s in model.slots:
        message = f"error-free envelope has an empty '{s.name}' slot: no translator in the chain fills it"
        cols.append(F.when(F.col(s.name).isNull(), F.raise_error(F.lit(message))).otherwise(F.col(s.name)).alias(s.name))
    return env.select(*cols, *[_quoted(k) for k in keep])


def error_texts(model: EnvelopeModel = ADMINISTRATIVE) -> Column:
    """The envelope's error descriptions as an array of strings, in append order."""
    return F.transform(F.col(model.errors_column), lambda e: e[model.error_field])


# Outcome labels of the two-lookup administrative chain.
OUTCOMES = ("document", "insurance_only", "branch_only", "both")


def outcome(model: EnvelopeModel = ADMINISTRATIVE) -> Column:
    """Classify an administrative envelope by the lookup errors it carries."""
    texts = error_texts(model)
    ins = F.array_contains(texts, INSURANCE_ERROR)
    br = F.array_contains(texts, BRANCH_ERROR)
    return (
        F.when(F.size(texts) == 0, F.lit("document"))
        .when(ins & br, F.lit("both"))
        .when(ins, F.lit("insurance_only"))
        .when(br, F.lit("branch_only"))
        .otherwise(F.lit("other"))
    )


# Flat row layout shared by the end-to-end jobs' read-back results.
FLAT_COLUMNS = (
    "outcome string, branchCode string, insuranceId int, code string, legalName string, town string, "
    "country string, id int, companyName string, errors array<string>"
)


def flatten_dead_letters(dead_letters: DataFrame, model: EnvelopeModel = ADMINISTRATIVE) -> DataFrame:
    """Flat rows of failed administrative envelopes: input, resolved fields and error texts."""
    inp = model.input_column
    return dead_letters.select(
        F.lit("dead_letter").alias("outcome"),
        F.col(f"{inp}.branchCode").alias("branchCode"),
        F.col(f"{inp}.insuranceId").alias("insuranceId"),
        *[F.col(f"branch.{f.name}").alias(f.name) for f in model.slot("branch").schema],
        *[F.col(f"insurance.{f.name}").alias(f.name) for f in model.slot("insurance").schema],
        error_texts(model).alias("errors"),
    )


def flatten_documents(documents: DataFrame, model: EnvelopeModel = ADMINISTRATIVE) -> DataFrame:
    """Flat rows of administrative documents: branch and insurer fields, no input, no errors."""
    return documents.select(
        F.lit("document").alias("outcome"),
        F.lit(None).cast("string").alias("branchCode"),
        F.lit(None).cast("int").alias("insuranceId"),
        *[F.col(f"branch.{f.name}").alias(f.name) for f in model.slot("branch").schema],
        *[F.col(f"insurance.{f.name}").alias(f.name) for f in model.slot("insurance").schema],
        F.array().cast("array<string>").alias("errors"),
    )
