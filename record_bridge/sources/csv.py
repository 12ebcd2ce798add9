"""CSV extracts and lookup tables.

CSV is read with a header line, comma separators and RFC 4180 quoting (a
quote inside a quoted value is doubled). Values are never trimmed. Typed
loads read every column as text by header name and then conform it, so a
code such as ``00100`` keeps its zeros; inference is an option for ad-hoc
scans only.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_bridge.model import BRANCH, INSURANCE, LEGACY_RECORD
from record_bridge.operators.envelope import _quoted, conform_schema
from record_bridge.session import pickle_by_value

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The header line of each file whose path arrives; empty files are left out."""
    from pyarrow import fs

    for batch in batches:
        found = []
        for path in batch.column(0).to_pylist():
            at = urlsplit(path)
            store = fs.LocalFileSystem() if at.scheme in ("", "file") else fs.FileSystem.from_uri(f"{at.scheme}://{at.netloc}/")[0]
            place = path.split(":", 1)[-1] if at.scheme in ("", "file") else f"{at.netloc}{at.path}" if at.scheme != "hdfs" else at.path
            with store.open_input_stream(place, compression="detect") as stream, io.TextIOWrapper(stream, "utf-8-sig") as text:
                line = text.readline().rstrip("\r\n")
            if line:
                found.append({"path": path, "header": next(csv.reader([line]))})
        yield pa.RecordBatch.from_pylist(found, pa.schema([("path", pa.string()), ("header", pa.list_(pa.string()))]))


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path`` by the column names of their header line, which tasks read."""
    pickle_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    headers = files.mapInArrow(_first_lines, "path string, header array<string>")
    groups = headers.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    return {tuple(g.header): g.paths for g in sorted(groups, key=lambda g: g.header)}


# Number types that inference gives, each of which holds the values of those before it.
_NUMBERS = ("int", "bigint", "double")


def _common_type(types: set[str]) -> str:
    """The type for a column that files were inferred to hold with ``types``: text unless all are numbers."""
    if len(types) == 1:
        return next(iter(types))
    return max(types, key=_NUMBERS.index) if types <= set(_NUMBERS) else "string"


def read_csv(
    spark: SparkSession, path: str, infer: bool = False, multi_line: bool = True, columns: Sequence[str] | None = None, **options: str
) -> DataFrame:
    """Read CSV with a header. Without inference every column is text, bound by header name.

    ``path`` may be a file or a folder; files in sub-folders are read too,
    and folder names add no columns. Each file's own header names its columns,
    so files may order them differently; a file that lacks a column of the
    others, or one of the wanted ``columns``, is an error.

    With ``infer``, a column has one type over all files: where one file's
    values are numbers and another's aren't, it is text.

    ``multi_line`` lets quoted values span lines; each file is then read by one
    task. Without it large files are cut up for many tasks.
    """
    opts = {
        **CSV_OPTIONS,
        "inferSchema": str(infer).lower(),
        "multiLine": str(multi_line).lower(),
        "recursiveFileLookup": "true",
        **options,
    }
    groups = list(_files_by_header(spark, path).values())
    if len(groups) < 2:
        whole = spark.read.options(**opts).csv(path)
        return whole if columns is None else whole.select(*[_quoted(c) for c in columns])
    parts = [spark.read.options(**{**opts, "inferSchema": "false"}).csv(files) for files in groups]
    if infer:
        found: dict[str, set[str]] = {}
        for files in groups:
            for name, dtype in spark.read.options(**opts).csv(files).dtypes:
                found.setdefault(name, set()).add(dtype)
        types = {name: _common_type(seen) for name, seen in found.items()}
        parts = [part.select(*[_quoted(c).try_cast(types[c]).alias(c) for c in part.columns]) for part in parts]
    if columns is not None:
        parts = [part.select(*[_quoted(c) for c in columns]) for part in parts]
    return reduce(DataFrame.unionByName, parts)


def stream_csv(spark: SparkSession, path: str, schema: str, multi_line: bool = True) -> DataFrame:
    """New CSV files of a folder as a stream of text columns.

    A stream has one column order: a file whose header differs from ``schema``
    stops the query instead of being read into the wrong columns.
    """
    opts = {**CSV_OPTIONS, "multiLine": str(multi_line).lower(), "recursiveFileLookup": "true", "enforceSchema": "false"}
    return spark.readStream.schema(schema).options(**opts).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV in the form :func:`read_csv` reads: header, RFC 4180 quoting, no trimming."""
    df.write.mode(mode).options(**CSV_OPTIONS, quoteAll="false").csv(path)


def csv_scan(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Ad-hoc scan with inferred column types: an all-integer column becomes a number."""
    return read_csv(spark, path, infer=True, multi_line=multi_line)


def conform_legacy_records(df: DataFrame, keep=()) -> DataFrame:
    """Legacy records bound by name: ``branchCode`` text unchanged, ``insuranceId`` as a 32-bit integer."""
    return conform_schema(df, LEGACY_RECORD, keep)


def conform_branches(df: DataFrame) -> DataFrame:
    """Branch lookup bound by name with every column as text."""
    return conform_schema(df, BRANCH)


def conform_insurers(df: DataFrame) -> DataFrame:
    """Insurer lookup bound by name, ``id`` read as a 32-bit integer."""
    return conform_schema(df, INSURANCE)


def load_legacy_csv(spark: SparkSession, path: str, keep=(), multi_line: bool = True) -> DataFrame:
    columns = [*LEGACY_RECORD.fieldNames(), *keep]
    return conform_legacy_records(read_csv(spark, path, multi_line=multi_line, columns=columns), keep)


def load_branches_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    return conform_branches(read_csv(spark, path, multi_line=multi_line, columns=BRANCH.fieldNames()))


def load_insurers_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    return conform_insurers(read_csv(spark, path, multi_line=multi_line, columns=INSURANCE.fieldNames()))
