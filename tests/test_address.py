import pytest

from merchlink.functions.address import LABELS, append_segments

# Made-up one-line addresses for the test.
CASES = [
    ("5 Bramar Ave, Galvensar Falls, MA 01488",
     {"AddressNumber": "5", "StreetName": "Bramar", "StreetNamePostType": "Ave", "PlaceName": "Galvensar Falls",
      "StateName": "MA", "ZipCode": "01488"}),
    ("35 VINSELVOR PKWY UNIT 940 SARBERQUINVILLE IL 00000",
     {"AddressNumber": "35", "StreetName": "VINSELVOR", "StreetNamePostType": "PKWY", "OccupancyType": "UNIT",
      "OccupancyIdentifier": "940", "PlaceName": "SARBERQUINVILLE", "StateName": "IL", "ZipCode": "00000"}),
    ("C/O RADI PO BOX 8945, LOHAL, WA 98462-0001",
     {"Recipient": "C/O RADI", "USPSBoxType": "PO BOX", "USPSBoxID": "8945", "PlaceName": "LOHAL", "StateName": "WA",
      "ZipCode": "98462-0001"}),
    ("3 NORVEN WAY & BRASELVEN AVE, BERULTORVILLE, CO 80515",
     {"AddressNumber": "3", "StreetName": "NORVEN BRASELVEN", "StreetNamePostType": "WAY AVE", "IntersectionSeparator": "&",
      "PlaceName": "BERULTORVILLE", "StateName": "CO", "ZipCode": "80515"}),
    ("22 NE ULEM DR S # 7, TAMFEL, CO",
     {"AddressNumber": "22", "StreetNamePreDirectional": "NE", "StreetName": "ULEM", "StreetNamePostType": "DR",
      "StreetNamePostDirectional": "S", "OccupancyType": "#", "OccupancyIdentifier": "7", "PlaceName": "TAMFEL", "StateName": "CO"}),
    ("6 SW  OSTTES AVE\tDIDI HEIGHTS TX 75190",
     {"AddressNumber": "6", "StreetNamePreDirectional": "SW", "StreetName": "OSTTES", "StreetNamePostType": "AVE",
      "PlaceName": "DIDI HEIGHTS", "StateName": "TX", "ZipCode": "75190"}),
    ("Acme Tower, 5 Oak St, Salem, VT 01000",
     {"BuildingName": "Acme Tower", "AddressNumber": "5", "StreetName": "Oak", "StreetNamePostType": "St", "PlaceName": "Salem",
      "StateName": "VT", "ZipCode": "01000"}),
    ("Old Lighthouse, 5 Oak St, Salem, VT",
     {"LandmarkName": "Old Lighthouse", "AddressNumber": "5", "StreetName": "Oak", "StreetNamePostType": "St", "PlaceName": "Salem",
      "StateName": "VT"}),
    ("Corner of Oak St & Elm Ave, Salem, VT",
     {"CornerOf": "Corner of", "StreetName": "Oak Elm", "StreetNamePostType": "St Ave", "IntersectionSeparator": "&",
      "PlaceName": "Salem", "StateName": "VT"}),
    ("N6W2301 Oak Rd, Salem, WI",
     {"AddressNumberPrefix": "N6W", "AddressNumber": "2301", "StreetName": "Oak", "StreetNamePostType": "Rd", "PlaceName": "Salem",
      "StateName": "WI"}),
    ("RR 2 BOX 45, SALEM, VT 01000",
     {"USPSBoxGroupType": "RR", "USPSBoxGroupID": "2", "USPSBoxType": "BOX", "USPSBoxID": "45", "PlaceName": "SALEM",
      "StateName": "VT", "ZipCode": "01000"}),
    ("5 Oak St Bldg 4, Salem, VT",
     {"AddressNumber": "5", "StreetName": "Oak", "StreetNamePostType": "St", "SubaddressType": "Bldg", "SubaddressIdentifier": "4",
      "PlaceName": "Salem", "StateName": "VT"}),
    (None, {}),
    ("", {}),
]


@pytest.mark.parametrize("text, expected", CASES)
def test_segments(spark, text, expected):
    df = spark.createDataFrame([(text,)], "full_address string")
    row = append_segments(df, "full_address").first().asDict()
    assert list(row)[1:] == list(LABELS)
    got = {k: v for k, v in row.items() if k != "full_address" and v}
    assert got == expected
    assert all(row[label] is not None for label in LABELS)


def test_held_out_agreement_with_structured_fields(spark, data_root):
    """Most one-line addresses restate the record's own street, city, state and zip;
    the segments must agree with those fields on nearly every such row."""
    from pyspark.sql import functions as F

    from merchlink.functions.text import join_nonempty
    from merchlink.plans.address import segment_free_text_addresses

    df = segment_free_text_addresses(spark, f"{data_root}/sf0.01").where(F.col("full_address").isNotNull())

    def key(c):
        return F.upper(F.trim(F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"\s+", " ")))

    street = F.upper(join_nonempty(" ", *[F.col(c) for c in (
        "AddressNumber", "StreetNamePreDirectional", "StreetName", "StreetNamePostType", "StreetNamePostDirectional",
        "USPSBoxType", "USPSBoxID")]))
    rates = df.agg(
        F.avg((F.upper("PlaceName") == key("city")).cast("double")).alias("city"),
        F.avg((F.upper("StateName") == key("state")).cast("double")).alias("state"),
        F.avg((F.col("ZipCode").substr(1, 5) == key("zip").substr(1, 5)).cast("double")).alias("zip"),
        F.avg((street == key("addr1")).cast("double")).alias("street"),
    ).first()
    assert rates.city >= 0.95 and rates.state >= 0.95 and rates.zip >= 0.95
    assert rates.street >= 0.85, rates
