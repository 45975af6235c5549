"""Parsing stored service answers: postal XML, place-search JSON and place-detail JSON.

Each parser is a built-in ``from_xml`` / ``from_json`` call with an explicit schema,
plus a corrupt-record column so that answers cut off mid-text are told apart from
well-formed ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchlink.functions.text import col_

POSTAL_FIELDS = ("FirmName", "Address2", "City", "State", "Zip5", "Zip4")
POSTAL_SCHEMA = (
    "Address STRUCT<FirmName: STRING, Address2: STRING, City: STRING, State: STRING, Zip5: STRING, "
    "Zip4: STRING, Error: STRUCT<Number: STRING, Description: STRING>>, _corrupt STRING"
)
SEARCH_SCHEMA = (
    "results ARRAY<STRUCT<id: STRING, place_id: STRING, name: STRING, formatted_address: STRING, "
    "types: ARRAY<STRING>>>, status STRING, _corrupt STRING"
)
DETAILS_SCHEMA = (
    "result STRUCT<address_components: ARRAY<STRUCT<long_name: STRING, short_name: STRING, "
    "types: ARRAY<STRING>>>, place_id: STRING>, status STRING, _corrupt STRING"
)
_CORRUPT = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}


def parse_postal_xml(c: str | Column) -> Column:
    """A struct with ``ok`` (parsed, has an Address and no Error), ``is_error``,
    ``error_text`` and the six verified fields ('' when absent, empty or on error).
    Entities are decoded; values are not trimmed."""
    p = F.from_xml(col_(c), POSTAL_SCHEMA, {**_CORRUPT, "ignoreSurroundingSpaces": "false"})
    parsed = p["_corrupt"].isNull() & p["Address"].isNotNull()
    has_error = p["Address"]["Error"].isNotNull()
    ok = parsed & ~has_error
    fields = {f: F.when(ok, F.coalesce(p["Address"][f], F.lit(""))).otherwise(F.lit("")) for f in POSTAL_FIELDS}
    return F.struct(
        ok.alias("ok"),
        (~ok).alias("is_error"),
        F.when(parsed & has_error, p["Address"]["Error"]["Description"]).alias("error_text"),
        *[v.alias(k) for k, v in fields.items()],
    )


def parse_search_json(c: str | Column) -> Column:
    """Parsed place-search answer: ``results`` (NULL when the text does not parse) and ``status``."""
    p = F.from_json(col_(c), SEARCH_SCHEMA, _CORRUPT)
    return F.struct(
        F.when(p["_corrupt"].isNull(), p["results"]).alias("results"),
        F.when(p["_corrupt"].isNull(), p["status"]).alias("status"),
        p["_corrupt"].isNull().alias("parsed"),
    )


def parse_details_json(c: str | Column) -> Column:
    """Parsed place-detail answer: ``components`` (ordered), ``status`` and ``parsed``."""
    p = F.from_json(col_(c), DETAILS_SCHEMA, _CORRUPT)
    return F.struct(
        F.when(p["_corrupt"].isNull(), p["result"]["address_components"]).alias("components"),
        F.when(p["_corrupt"].isNull(), p["status"]).alias("status"),
        p["_corrupt"].isNull().alias("parsed"),
    )


def has_type(types: Column, name: str) -> Column:
    """True when the type list holds exactly ``name`` (NULL list: false)."""
    return F.coalesce(F.array_contains(types, name), F.lit(False))


def xml_escape(c: Column) -> Column:
    """Escape &, < and > for XML text."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
