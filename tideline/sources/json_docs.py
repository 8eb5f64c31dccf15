"""JSON documents: elements of landed JSON array files, parsed to variants.

A landed JSON array file is framed as one element per row (file, index, text).
Each element parses on its own, so one damaged element never hides the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string value (not a key) that is empty, the word null, or the two
# characters backslash and n (written as an escaped backslash and n in JSON
# text); used to turn such leaves into JSON null.
_TOKEN_LEAF = r'([:\[,]\s*)"(?:\\\\n|null)?"(?=\s*[,}\]])'


def null_token_leaves(text: Column) -> Column:
    """JSON text with string leaves equal to '', 'null' or a literal '\\n' made null."""
    return F.regexp_replace(text, _TOKEN_LEAF, "$1null")


def parse_object(text: Column) -> Column:
    """Variant of JSON text that is an object; NULL for invalid JSON or any other value."""
    v = F.try_parse_json(text)
    return F.when(text.rlike(r"^\s*\{"), v)


def field(doc: Column, key: str, as_type: str = "string") -> Column:
    """The value of ``key`` (exact case, spaces allowed) as ``as_type``; NULL when
    missing, JSON null or not readable as that type."""
    path = '$["' + key.replace('"', '\\"') + '"]'
    return F.try_variant_get(doc, path, as_type)


def number_text(doc: Column, key: str) -> Column:
    """The value of ``key`` as text; a number that JSON gives with an exponent is
    written out, so that it reads like any other number."""
    text = field(doc, key)
    plain = F.regexp_replace(text.try_cast("decimal(38,10)").cast("string"), r"\.0+$", "")
    return F.when(text.rlike(r"^-?[0-9]\.[0-9]+E-?[0-9]+\z"), plain).otherwise(text)
