"""The translation model: record types, envelope layout and error texts.

An envelope carries one input record, one optional slot per entity that a
translator can fill, and the ordered list of errors that translators appended.
The layout is described by :class:`EnvelopeModel`, so the same operators serve
any record type; :data:`ADMINISTRATIVE` is the legacy administrative document
model that the shipped jobs translate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType(),
          "timestamp": T.TimestampType()}


def record_type(ddl: str) -> T.StructType:
    """A struct of nullable fields from ``"name type, ..."``; unlike Spark's own reader it needs no session."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.strip().split(" ")
        fields.append(T.StructField(name, _TYPES[dtype], True))
    return T.StructType(fields)


LEGACY_RECORD = record_type("branchCode string, insuranceId int")
BRANCH = record_type("code string, legalName string, town string, country string")
INSURANCE = record_type("id int, companyName string")

# Error texts appended by the two shipped lookups; they are part of the output.
INSURANCE_ERROR = "Translator responsible for adding insurance information"
BRANCH_ERROR = "Translator responsible for decoding branch information from free text"


@dataclass(frozen=True)
class Slot:
    """An entity slot of the envelope: a column holding a nullable struct."""

    name: str
    schema: T.StructType


@dataclass(frozen=True)
class EnvelopeModel:
    """Column layout of a translation envelope and of the document built from it."""

    input_column: str
    input_schema: T.StructType
    slots: tuple[Slot, ...]
    errors_column: str = "translationErrors"
    error_field: str = "translatorDescription"

    @property
    def error_type(self) -> T.StructType:
        return T.StructType([T.StructField(self.error_field, T.StringType(), True)])

    @property
    def errors_type(self) -> T.ArrayType:
        return T.ArrayType(self.error_type, True)

    @property
    def envelope_schema(self) -> T.StructType:
        fields = [T.StructField(self.input_column, self.input_schema, True)]
        fields += [T.StructField(s.name, s.schema, True) for s in self.slots]
        fields.append(T.StructField(self.errors_column, self.errors_type, True))
        return T.StructType(fields)

    @property
    def document_schema(self) -> T.StructType:
        return T.StructType([T.StructField(s.name, s.schema, True) for s in self.slots])

    @property
    def envelope_columns(self) -> list[str]:
        return [self.input_column, *(s.name for s in self.slots), self.errors_column]

    def slot(self, name: str) -> Slot:
        for s in self.slots:
            if s.name == name:
                return s
        raise KeyError(f"the envelope has no slot named {name!r}")


ADMINISTRATIVE = EnvelopeModel(
    input_column="legacyAdministrativeDocument",
    input_schema=LEGACY_RECORD,
    slots=(Slot("branch", BRANCH), Slot("insurance", INSURANCE)),
)
