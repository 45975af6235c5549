"""Rule-based segmentation of one-line US addresses into 25 labelled parts.

The labels are those of the common statistical US address tagger.  Parsing here is
a fixed set of anchored regular expressions and array functions (JVM-side, no
Python) over small lexicons of USPS street suffixes, directionals, unit designators
and state codes:

1. a leading ``C/O name`` is the Recipient, and rarer parts with a fixed form are taken out:
   a building or landmark before the street number, ``corner of``, grid prefixes (``N6W`` in
   ``N6W2301``), the route of a rural box and a numbered building, tower or wing;
2. a trailing 5-digit zip (optionally +4) is the ZipCode, and a state code before
   it the StateName;
3. with commas, the last remaining part is the PlaceName and the rest the street;
   without, the street ends at its first suffix (and unit), the rest is the place;
4. the street is a PO box, or its tokens are labelled: unit, post-directional and
   suffix from the end, number, pre-directional, pre-modifier and pre-type from the
   front, the rest is the name; ``&`` joins two streets of an intersection.

Absent parts are empty.  Values keep the input's case; runs of whitespace are
collapsed to one space.  Irregular addresses will be labelled differently from a
trained tagger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The 25 labels, in output order.
LABELS = (
    "AddressNumber", "StreetName", "PlaceName", "StateName", "ZipCode", "AddressNumberPrefix",
    "AddressNumberSuffix", "StreetNamePreDirectional", "StreetNamePostDirectional", "StreetNamePreModifier",
    "StreetNamePostType", "StreetNamePreType", "USPSBoxType", "USPSBoxID", "USPSBoxGroupType", "USPSBoxGroupID",
    "LandmarkName", "CornerOf", "IntersectionSeparator", "OccupancyType", "OccupancyIdentifier",
    "SubaddressIdentifier", "SubaddressType", "Recipient", "BuildingName",
)

# USPS street suffixes (common forms and abbreviations).
STREET_TYPES = (
    "ALLEY", "ALY", "AVENUE", "AVE", "AV", "BOULEVARD", "BLVD", "BYPASS", "BYP", "CIRCLE", "CIR", "COURT", "CT",
    "COVE", "CV", "CRESCENT", "CRES", "CROSSING", "XING", "DRIVE", "DR", "EXPRESSWAY", "EXPY", "FREEWAY", "FWY",
    "HIGHWAY", "HWY", "LANE", "LN", "LOOP", "MALL", "PARK", "PARKWAY", "PKWY", "PASS", "PATH", "PIKE", "PLACE",
    "PL", "PLAZA", "PLZ", "POINT", "PT", "ROAD", "RD", "ROUTE", "RTE", "ROW", "RUN", "SQUARE", "SQ", "STREET",
    "ST", "TERRACE", "TER", "TRACE", "TRCE", "TRAIL", "TRL", "TURNPIKE", "TPKE", "WALK", "WAY", "WY",
)
# Directionals, long forms first.
DIRECTIONALS = ("NORTHEAST", "NORTHWEST", "SOUTHEAST", "SOUTHWEST", "NORTH", "SOUTH", "EAST", "WEST", "NE", "NW", "SE", "SW", "N", "S", "E", "W")
# Unit designators that take an identifier.
OCCUPANCY_TYPES = ("APARTMENT", "APT", "SUITE", "STE", "UNIT", "ROOM", "RM", "FLOOR", "FL", "DEPT", "LOT", "SPACE", "SPC", "TRLR", "#")
# Street types that stand before the name (AVENUE B, HIGHWAY 9).
PRE_TYPES = ("AVENUE", "HIGHWAY", "HWY", "ROUTE", "RTE")
PRE_MODIFIERS = ("OLD", "NEW")
# US state and territory codes.
STATE_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "DC", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA",
    "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR",
    "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY", "PR", "GU", "VI", "AS", "MP",
)
BOX_TYPES = ("PO BOX", "P.O. BOX", "P O BOX", "POST OFFICE BOX", "BOX")


def _alt(words) -> str:
    return "|".join(w.replace(".", r"\.").replace("#", r"\#") for w in words)


_TYPE = _alt(STREET_TYPES)
_DIR = _alt(DIRECTIONALS)
_OCC = _alt(OCCUPANCY_TYPES)
_OCC_RE = rf"(?:(?:{_OCC})\b|\#)"

BOX_RE = rf"(?i)^({_alt(BOX_TYPES)})\s*([A-Z0-9-]+)\s*$"
# A street without commas ends at its first suffix (plus an optional directional and unit).
STREET_THEN_PLACE_RE = (
    rf"(?i)^(.*?\b(?:{_TYPE})\b(?:\s+(?:&|AND)\s+.*?\b(?:{_TYPE})\b)?(?:\s+(?:{_DIR})\b)?"
    rf"(?:\s*{_OCC_RE}\s*[A-Z0-9-]+)?)\s+(\S.*)$"
)
BOX_THEN_PLACE_RE = rf"(?i)^((?:{_alt(BOX_TYPES)})\s*[A-Z0-9-]+)\s+(\S.*)$"

# A name before the street number, as in "Acme Tower, 5 Oak St"; a zip is no street number.
_BEFORE_NUMBER = r"\s*,\s*(?=[0-9]+[A-Z]?\s+[A-Z#])(?![0-9]{5}\b)"
# Parts with a form of their own, taken out of the text in this order: labels and pattern.
FIXED_PARTS = (
    (("BuildingName",), rf"(?i)^([^0-9,]+\b(?:BUILDING|BLDG|TOWERS?|CENTER|CENTRE)){_BEFORE_NUMBER}"),
    (("LandmarkName",), rf"(?i)^([^0-9,]+?){_BEFORE_NUMBER}"),
    (("CornerOf",), r"(?i)^(CORNER OF)\s+"),
    (("AddressNumberPrefix",), r"(?i)^([NSEW][0-9]+[NSEW])(?=[0-9]+\s)"),
    (("USPSBoxGroupType", "USPSBoxGroupID"), r"(?i)^(RR|RURAL ROUTE|HCR?|HIGHWAY CONTRACT|PSC|CMR)\s+([0-9]+[A-Z]?),?\s+(?=BOX\b)"),
    (("SubaddressType", "SubaddressIdentifier"), r"(?i)(?<=[A-Z0-9]),?\s+(BUILDING|BLDG|TOWER|WING)\s+([0-9]+[A-Z]?|[A-Z])(?=\s*,|\s*$)"),
)


SEP = "\u0001"


def groups(c: Column, pattern: str, n: int) -> Column:
    """All ``n`` groups of one match of ``pattern`` (anchored) as an array, by a single
    regex evaluation; an array of one element (the input) when it does not match.
    Groups that did not take part are ''."""
    template = SEP.join(f"${i}" for i in range(1, n + 1))
    return F.split(F.regexp_replace(c, pattern, template), SEP, -1)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once: a lambda variable binds it, so the
    optimizer never copies its expression into each use (which would grow plans
    exponentially when a later filter is pushed down through chained steps)."""
    return F.element_at(F.transform(F.array(value), body), 1)


STREET_LABELS = (
    "AddressNumber", "AddressNumberSuffix", "StreetNamePreDirectional", "StreetNamePreModifier",
    "StreetNamePreType", "StreetName", "StreetNamePostType", "StreetNamePostDirectional",
    "OccupancyType", "OccupancyIdentifier",
)


def _last(t: Column, k: int = 1) -> Column:
    return F.upper(F.try_element_at(t, F.lit(-k)))


def _drop_last(t: Column, k: int) -> Column:
    return F.slice(t, 1, F.greatest(F.size(t) - k, F.lit(0)))


def _drop_first(t: Column) -> Column:
    return F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0)))


def _first(t: Column) -> Column:
    return F.try_element_at(t, F.lit(1))


def street_labels(street: Column) -> Column:
    """A struct of the ten street labels of one street (no box, no intersection): the
    unit, post-directional and suffix are peeled off the end, the number, number
    suffix, pre-directional, pre-modifier and pre-type off the front; the rest is the
    name.  Array functions and lexicon look-ups only: no backtracking."""
    blank = F.lit("")
    pre_types = tuple(w for w in PRE_TYPES if " " not in w)

    def front(t, found, labels):
        # peel the optional front tokens in order, then the name
        steps = (("AddressNumberSuffix", ("1/2",)), ("StreetNamePreDirectional", DIRECTIONALS),
                 ("StreetNamePreModifier", PRE_MODIFIERS), ("StreetNamePreType", pre_types))

        def step(i, t, acc):
            if i == len(steps):
                return F.struct(*[acc.get(n, blank).alias(n) for n in STREET_LABELS[:5]],
                                F.array_join(t, " ").alias("StreetName"),
                                *[found[n].alias(n) for n in STREET_LABELS[6:]])
            label, words = steps[i]
            hit = (F.size(t) >= 2) & F.upper(_first(t)).isin(*words)
            return let(F.struct(hit.alias("h"), F.when(hit, _first(t)).otherwise(blank).alias("v"),
                                F.when(hit, _drop_first(t)).otherwise(t).alias("t")),
                       lambda x: step(i + 1, x["t"], {**acc, label: x["v"]}))

        return step(0, t, labels)

    tokens = F.filter(F.split(F.coalesce(street, blank), " "), lambda x: x != "")
    return let(tokens, lambda t0: let(
        (F.size(t0) >= 3) & _last(t0, 2).isin(*OCCUPANCY_TYPES),
        lambda occ: let(F.when(occ, _drop_last(t0, 2)).otherwise(t0), lambda t1: let(
            (F.size(t1) >= 3) & _last(t1).isin(*DIRECTIONALS) & _last(t1, 2).isin(*STREET_TYPES),
            lambda pdir: let(F.when(pdir, _drop_last(t1, 1)).otherwise(t1), lambda t2: let(
                F.coalesce(_first(t2), blank).rlike("^[0-9]+[A-Za-z]?$"),
                lambda num: let(
                    (F.size(t2) >= F.when(num, F.lit(3)).otherwise(F.lit(2))) & _last(t2).isin(*STREET_TYPES),
                    lambda typ: let(F.when(typ, _drop_last(t2, 1)).otherwise(t2), lambda t3: let(
                        F.when(num, _drop_first(t3)).otherwise(t3),
                        lambda t4: front(
                            t4,
                            {
                                "StreetNamePostType": F.when(typ, F.try_element_at(t2, F.lit(-1))).otherwise(blank),
                                "StreetNamePostDirectional": F.when(pdir, F.try_element_at(t1, F.lit(-1))).otherwise(blank),
                                "OccupancyType": F.when(occ, F.try_element_at(t0, F.lit(-2))).otherwise(blank),
                                "OccupancyIdentifier": F.when(occ, F.try_element_at(t0, F.lit(-1))).otherwise(blank),
                            },
                            {"AddressNumber": F.when(num, _first(t3)).otherwise(blank)},
                        ),
                    )),
                ),
            )),
        )),
    ))


def take_fixed_parts(text: Column) -> Column:
    """A struct of the fixed parts by label and the ``rest`` of the text without them."""
    found = []
    for labels, pattern in FIXED_PARTS:
        found += [F.regexp_extract(text, pattern, i + 1).alias(label) for i, label in enumerate(labels)]
        text = F.regexp_replace(text, pattern, "")
    return F.struct(*found, text.alias("rest"))


def segment_address(c: str | Column) -> Column:
    """A struct of the 25 labelled parts of a one-line address ('' when absent)."""
    blank = F.lit("")
    src = F.col(c) if isinstance(c, str) else c
    clean = F.trim(F.regexp_replace(F.regexp_replace(F.coalesce(src, blank), SEP, ""), r"\s+", " "))
    recipient_re = r"(?i)^(C/O\s+[^0-9,]*?)\s*(?=[0-9]|,|$|(?:P\.?\s*O\.?\s*)?BOX\b)"

    def after_state(known, z, r):
        last2 = F.regexp_extract(r, r"(?:^|[\s,])([A-Za-z]{2})\s*$", 1)
        return let(F.when(F.upper(last2).isin(*STATE_CODES), last2).otherwise(blank), lambda st: let(
            F.filter(F.split(F.when(st != "", F.regexp_replace(r, r"[\s,]*[A-Za-z]{2}\s*$", "")).otherwise(r), r"\s*,\s*"),
                     lambda p: F.trim(p) != ""),
            lambda parts: let(F.coalesce(F.try_element_at(parts, F.lit(1)), blank), lambda one: let(
                F.struct(
                    F.when(F.size(parts) < 2, groups(one, BOX_THEN_PLACE_RE, 2)).otherwise(F.array(blank)).alias("box"),
                    F.when(F.size(parts) < 2, groups(one, STREET_THEN_PLACE_RE, 2)).otherwise(F.array(blank)).alias("typ"),
                ),
                lambda split: finish(known, z, st, parts, one, split),
            )),
        ))

    def finish(known, z, st, parts, one, split):
        n = F.size(parts)
        by_box, by_type = F.size(split["box"]) == 2, F.size(split["typ"]) == 2
        street = (F.when(n >= 2, F.array_join(F.slice(parts, 1, F.greatest(n - 1, F.lit(1))), " "))
                  .when(by_box, split["box"][0]).when(by_type, split["typ"][0]).otherwise(one))
        place = (F.when(n >= 2, F.try_element_at(parts, F.lit(-1)))
                 .when(by_box, split["box"][1]).when(by_type, split["typ"][1]).otherwise(blank))
        return let(F.struct(street.alias("street"), F.trim(F.coalesce(place, blank)).alias("place")), lambda sp: let(
            F.struct(groups(sp["street"], BOX_RE, 2).alias("box"),
                     F.regexp_extract(sp["street"], r"(?i)\s(&|AND)\s", 1).alias("sep")),
            lambda bs: let(
                F.struct(
                    street_labels(F.when(bs["sep"] != "", F.regexp_extract(sp["street"], r"(?i)^(.*?)\s(?:&|AND)\s", 1))
                                  .otherwise(sp["street"])).alias("p1"),
                    street_labels(F.when(bs["sep"] != "", F.regexp_extract(sp["street"], r"(?i)\s(?:&|AND)\s(.*)$", 1))
                                  .otherwise(blank)).alias("p2"),
                    ((F.size(bs["box"]) == 2) & (bs["box"][0] != "")).alias("is_box"),
                ),
                lambda st2: labels(known, z, st, sp, bs, st2),
            ),
        ))

    def labels(known, z, st, sp, bs, lab):
        fields = {label: blank for label in LABELS}
        for label in STREET_LABELS:
            v1, v2 = lab["p1"][label], lab["p2"][label]
            value = F.trim(F.concat_ws(" ", v1, v2)) if label in ("StreetName", "StreetNamePostType") else v1
            fields[label] = F.when(lab["is_box"], blank).otherwise(value)
        fields["USPSBoxType"] = F.when(lab["is_box"], bs["box"][0]).otherwise(blank)
        fields["USPSBoxID"] = F.when(lab["is_box"], bs["box"][1]).otherwise(blank)
        fields["IntersectionSeparator"] = bs["sep"]
        fields["PlaceName"] = sp["place"]
        fields["StateName"] = st
        fields["ZipCode"] = z
        fields.update(known)
        return F.struct(*[F.coalesce(fields[label], blank).alias(label) for label in LABELS])

    return let(clean, lambda s: let(F.regexp_extract(s, recipient_re, 1), lambda rc: let(
        F.trim(F.regexp_replace(F.substring(s, F.length(rc) + 1, 1 << 30), r"^\s*,\s*", "")),
        lambda r0: let(take_fixed_parts(r0), lambda taken: let(
            F.regexp_extract(taken["rest"], r"([0-9]{5}(?:-[0-9]{4})?)\s*$", 1),
            lambda z: let(
                F.regexp_replace(taken["rest"], r"[\s,]*[0-9]{5}(?:-[0-9]{4})?\s*$", ""),
                lambda r1: after_state(
                    {"Recipient": rc, **{label: taken[label] for labels, _ in FIXED_PARTS for label in labels}}, z, r1
                ),
            ),
        )),
    )))


def append_segments(df: DataFrame, c: str) -> DataFrame:
    """``df`` with the 25 labelled parts of column ``c`` appended as string columns.

    The parts come from one struct, computed once per row."""
    return df.withColumn("_seg", segment_address(c)).select(
        *[F.col(x) for x in df.columns], *[F.col(f"_seg.{label}").alias(label) for label in LABELS]
    )
