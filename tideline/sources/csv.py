"""CSV records of landed files, read by position with exact record numbers.

Spark's CSV reader finds the records, quoted line breaks included.  It fits all
files to one schema, though, while landed files differ in their columns and some
records are short or long.  So the reader is given a single column: it then
returns the text of every record that has more, and this module splits the text
into as many fields as there are, and numbers the records of each file.

A quote opens a field only as the field's first character.  Each byte that
isn't part of valid UTF-8 becomes one U+FFFD.  Record 0 is the header.  Blank
lines hold no record.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import workspace
from tideline.sources.lines import file_columns, many_files

# The inside of a quoted field.  All repeats are possessive: Java then matches
# fields of any length without recursion and without trying anything twice.
_BODY = '(?:[^"]++|"")*+'

# Valid UTF-8 sequences, each byte written as the character of that number.
_VALID = "|".join([
    r"[\x00-\x7F]",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
])


def text_of_bytes(chars: Column) -> Column:
    """Text from its UTF-8 bytes, each given as the character of that number, with
    one U+FFFD for every byte outside valid UTF-8."""
    text = F.encode(chars, "ISO-8859-1").cast("string")
    mended = F.regexp_replace(chars, rf"\G((?:{_VALID})*+)[\x80-\xFF]", "$1ï¿½")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(mended, "ISO-8859-1").cast("string"))


def _code(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError(f"a delimiter is one character other than a quote, not {delimiter!r}")
    return f"\\x{{{ord(delimiter):x}}}"


def split_fields(record: Column, delimiter: str = ",", quoted: bool = True) -> Column:
    """Field texts of one CSV record, quotes removed, empty fields as ''."""
    d = _code(delimiter)
    plain = F.split(record, d, -1)
    if not quoted:
        return plain
    found = F.regexp_extract_all(
        F.concat(F.lit(delimiter), record), F.lit(f'{d}("{_BODY}"?+[^{d}]*+|[^{d}]*+)'), F.lit(1)
    )

    def unquote(field: Column) -> Column:
        inner = F.regexp_extract(field, f'^"({_BODY})', 1)
        rest = F.substring(field, F.length(inner) + 3, F.length(field))
        return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)

    return F.when(record.contains('"'), F.transform(found, unquote)).otherwise(plain)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the records of each file; the reader gives a file whole and in order."""
    last, n = None, 0
    for batch in batches:
        path = batch.column("path").to_pylist()
        numbers = np.empty(len(path), np.int64)
        for i, p in enumerate(path):
            n = n + 1 if p == last else 0
            numbers[i], last = n, p
        yield batch.append_column("record_no", pa.array(numbers))


def records(
    spark: SparkSession, root: str, delimiter: str = ",", quoted: bool = True, line_end: str = "\n", glob: str | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Every CSV record below ``root``: ``path``, ``record_no`` (0 = header),
    ``text``, ``fields``, ``modified`` and ``size``.

    ``glob`` limits the files by name, ``files`` to those paths below ``root``.
    With ``quoted`` off, quotes are ordinary
    characters.  A file is read by one task.
    """
    _code(delimiter)
    quote = '"' if quoted else ""
    reader = spark.read.schema("first string, record string").options(
        multiLine=True, sep=delimiter, quote=quote, escape=quote, lineSep=line_end, encoding="ISO-8859-1",
        columnNameOfCorruptRecord="record", recursiveFileLookup=True, **({"pathGlobFilter": glob} if glob else {}),
    )
    base = workspace.qualified(spark, root).rstrip("/") + "/"
    with many_files(spark):
        found = reader.csv(root if files is None else [f"{root.rstrip('/')}/{f}" for f in files]).select("first", "record", "_metadata")
    # A record of one field comes as that field, any other as its text.
    found = found.select(*file_columns(base, spark), F.coalesce("record", "first", F.lit("")).alias("text"), F.col("record").isNull().alias("single"))
    found = found.mapInArrow(_number, "path string, modified timestamp_ntz, size bigint, text string, single boolean, record_no bigint")
    text = text_of_bytes(F.col("text"))
    found = found.withColumn("text", F.regexp_replace(text, r"\r\z", "") if line_end == "\n" else text)
    fields = F.when(F.col("single"), F.array("text")).otherwise(split_fields(F.col("text"), delimiter, quoted))
    return found.select("path", "record_no", "text", "modified", "size", fields.alias("fields"))


def with_header(recs: DataFrame) -> DataFrame:
    """Data records (record_no >= 1) with their file's header fields as ``header``."""
    headers = recs.where(F.col("record_no") == 0).select("path", F.col("fields").alias("header"))
    return recs.where(F.col("record_no") >= 1).join(headers, "path", "left")


def fit_to_header(fields: Column, header: Column) -> Column:
    """Fields cut or padded with NULL to the header's width."""
    return F.transform(F.sequence(F.lit(1), F.size(header)), lambda i: F.get(fields, i - 1))
