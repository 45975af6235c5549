"""Data-quality operators: cleaning, rule labels and column layout.

The validation rules run in a fixed order and the first one a record breaks gives
its ``comments`` label; no record is dropped.  Messages are output values and keep
their historical spelling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlink.functions.text import blank, clean_printable, clean_strict

# The validation messages, in rule order, then the label of a record that passes.
RULE_MESSAGES = (
    "address line1 and address line 2 are same",
    "Business name should be present",
    "zip cannot be defaulted to 0",
    "city name should be populated with albhabets",
    "Numbers found in Business Name",
    "city name cannot have country populated",
    "city name cannot contain numbers and zip codes",
    "business name cannot contain urls",
)
PASS_MESSAGE = "No Missing Fields"


@dataclass(frozen=True)
class Roles:
    """Which columns play the mandatory roles of a name-and-address record."""

    name: str = "name"
    addr1: str = "addr1"
    addr2: str = "addr2"
    city: str = "city"
    state: str = "state"
    zip: str = "zip"
    country: str = "country"

    def fields(self) -> tuple[str, ...]:
        return (self.name, self.addr1, self.addr2, self.city, self.state, self.zip, self.country)


DEFAULT_ROLES = Roles()


def clean_fields(df: DataFrame, cols: Sequence[str], strict: bool = False, null_as_empty: bool = False) -> DataFrame:
    """Delete non-printable ASCII (and with ``strict`` also * - [ ]) from ``cols``, then trim."""
    fn = clean_strict if strict else clean_printable
    return df.withColumns({c: fn(blank(c) if null_as_empty else F.col(c)) for c in cols})


def rule_label(roles: Roles = DEFAULT_ROLES) -> Column:
    """The label of the first broken rule, over already-cleaned, non-null fields."""
    name, a1, a2, city, zip_ = (F.col(c) for c in (roles.name, roles.addr1, roles.addr2, roles.city, roles.zip))
    checks = (
        a1 == a2,
        name == "",
        zip_.rlike("^0*$"),
        (F.length(city) == 1) & ~city.rlike("^[A-Za-z+]$"),
        name.rlike("^[0-9]+$"),
        F.lower(city) == "usa",
        city.rlike("^[0-9]*$"),
        name.contains("www.") | name.contains("WWW.") | name.contains(".com") | name.contains(".COM"),
    )
    label = None
    for check, msg in zip(checks, RULE_MESSAGES):
        label = F.when(check, F.lit(msg)) if label is None else label.when(check, F.lit(msg))
    return label.otherwise(F.lit(PASS_MESSAGE))


def validate_records(df: DataFrame, roles: Roles = DEFAULT_ROLES, out_col: str = "comments") -> DataFrame:
    """Clean the role fields to printable ASCII (NULL as '') and label each record."""
    cleaned = clean_fields(df, roles.fields(), null_as_empty=True)
    return cleaned.withColumn(out_col, rule_label(roles))


def mandatory_first(df: DataFrame, key: str, roles: Roles = DEFAULT_ROLES, last: Sequence[str] = ()) -> DataFrame:
    """Reorder to key, the seven role fields, the other columns in input order, then ``last``."""
    front = [key, *roles.fields()]
    rest = [c for c in df.columns if c not in front and c not in last]
    return df.select(*front, *rest, *last)


def pack_passthrough(df: DataFrame, cols: Sequence[str], out_col: str = "id", sep: str = ";") -> DataFrame:
    """Join ``cols`` with ``sep`` into one text column; NULL becomes ''."""
    return df.withColumn(out_col, F.concat_ws(sep, *[blank(F.col(c).cast("string")) for c in cols]))


def split_resolved(df: DataFrame, entity_col: str = "entity_id") -> tuple[DataFrame, DataFrame]:
    """Rows that carry an entity id, and the complementary rows that do not."""
    has = F.col(entity_col).isNotNull()
    return df.where(has), df.where(~has)
