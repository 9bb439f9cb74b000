"""Edge-case rows that are rare but possible in real source data. All rows are synthetic,
including the deliberately corrupted text and geometries."""

import math

from tests.made_up import X, Y, address, building, edit, square, pair_label, wkb

LARGE_ID = 2**62
INT_MAX = 2**31 - 1
MULTIPOLYGON_WITH_HOLE = wkb(
    [square(5000, side=100), square(5000, side=20)[::-1]], [square(5200)]
)

BUILDINGS = [
    building(
        LARGE_ID,
        "12",
        "STATE",
        unit_name="REAR",
        pre_dir1="N",
        suf_dir1="E",
        st_type1="ST",
    ),
    building(-7, "12", "state", 3, year_built=-5, stories=-1, bldg_condi=""),
    building(LARGE_ID + 1, east=None),
    building(LARGE_ID + 2, "", "", east=None, unit_name=""),
    building(
        LARGE_ID + 3,
        "14b",
        "peña",
        500,
        pre_dir1="north.",
        st_type1="Avenue,",
        year_built=9999,
    ),
    building(LARGE_ID + 4, "16-20", 'A" B', 1000, unit_name="#4\t#5"),
    building(LARGE_ID + 5, "16-20B", "NORTH", 1500, st_type1="COURT"),
    building(LARGE_ID + 6, "18", "LAKE\nSHORE", 2000, x_coord=math.nan),
    building(LARGE_ID + 7, "18", "LAKE SHORE", 2000, y_coord=math.inf),
    building(
        LARGE_ID + 8, "20", "🏠🏠🏠🏠", 2500, x_coord=2_000_000.0, y_coord=2_000_000.0
    ),
    building(LARGE_ID + 9, "20", "🏠🏠🏠🏡", 2500, x_coord=-0.0, y_coord=-1.0),
    building(LARGE_ID + 10, "22", "LONG " * 80 + "WAY", 3000, stories=2**40),
    building(LARGE_ID + 11, "24", "TWIN", 3500, geom=b"not an outline"),
    building(LARGE_ID + 12, "24", "TWIN", 3500, geom=wkb([square(3500)])[:-3]),
    building(
        LARGE_ID + 13, "26", "FLAT", 4000, geom=wkb([[(X, Y), (X + 9, Y), (X, Y)]])
    ),
    building(
        LARGE_ID + 14,
        "28",
        "EDGE",
        4500,
        geom=wkb([[(-5, 9), (-5, 20), (8, 20), (-5, 9)]]),
    ),
    building(
        LARGE_ID + 15, "30", "YARD", 5000, geom=MULTIPOLYGON_WITH_HOLE, year_built=1900
    ),
    building(LARGE_ID + 16, "32", "NONE", 5500, geom=wkb()),
    building(LARGE_ID + 17, "١٢", "ODD ", 6000, geom=wkb([square(6000)[::-1]])),
    building(LARGE_ID + 18, "34", "PARK", 9000, geom=wkb([square(9000, side=5000)])),
]

ADDRESSES = [
    address(
        LARGE_ID,
        "12",
        "N STATE ST",
        uspspn="CHICAGO",
        uspsst="IL",
        zip5="60601",
        pin="odd 1  ",
    ),
    address(-7, "12", "N STATE ST", pin="odd 1"),
    address(LARGE_ID + 1, east=None, pin=""),
    address(LARGE_ID + 2, east=None, uspspn="CHICAGO", uspsst="IL", pin="   "),
    address(LARGE_ID + 3, "14", "N PEÑA AVE", 505, pin=" odd 2"),
    address(LARGE_ID + 4, "16", 'A" B', 1000, zip5="6060", pin="00100000010000\n"),
    address(LARGE_ID + 5, None, None, 1500, zip5="60601", pin="odd 3"),
    address(
        LARGE_ID + 6, "18", "LAKE  SHORE 60601", 2000, longitude=math.nan, pin="odd 3"
    ),
    address(LARGE_ID + 7, "18", "LAKE SHORE", 2000, latitude=None),
    address(LARGE_ID + 8, "20", "🏠🏠🏠🏠", longitude=-math.inf, pin="odd 4"),
    address(LARGE_ID + 9, "20", "POLE", longitude=180.0, latitude=-90.0, pin="odd 4"),
    address(LARGE_ID + 10, "22", "LONG " * 80 + "WAX", 3000, pin="odd 5"),
    address(LARGE_ID + 11, "24", "TWIN", 3500, pin="odd 6"),
    address(LARGE_ID + 12, "24", "TWIN", longitude=-0.0, latitude=0.0),
    address(LARGE_ID + 13, "26", "ZERO", longitude=0.0, latitude=1e-5),
    address(LARGE_ID + 14, "30", "YARD", 5000, pin="odd hole"),
    address(LARGE_ID + 15, "30", "YARD", 5030, pin="odd 7"),
    address(LARGE_ID + 16, "31", "YARD", 5200, pin="odd 8"),
    address(LARGE_ID + 17, "1", "TURNED", 6000, pin="odd 8 "),
    address(LARGE_ID + 18, "34", "PARK", 11_000, 2000, pin=""),
]

TAXES = [
    {},
    {},
    {"pin": "", "township": "", "current_market_value": 0, "prior_market_value": 0},
    {
        "pin": "odd 1 ",
        "tax_code": "7    ",
        "assessment_year": 2013,
        "current_market_value": INT_MAX,
    },
    {
        "pin": "odd 1",
        "tax_code": "7",
        "assessment_year": 2012,
        "pass": 3,
        "current_market_value": 5,
    },
    {"pin": "odd 2", "mailing_address": "12  n. state\nst", "property_location": ""},
    {
        "pin": "odd 3",
        "mailing_address": "12 N STATE ST",
        "current_market_value": -INT_MAX - 1,
    },
    {"pin": "odd 4", "mailing_address": "CHICAGO IL", "township": "Ñ" * 13 + "   "},
    {
        "pin": "odd 4",
        "mailing_address": " ",
        "township": "🏠" * 14,
        "neighborhood": "010",
    },
    {"pin": "odd 7", "assessment_year": -INT_MAX, "building_age": INT_MAX},
    {
        "pin": "odd hole",
        "assessment_year": INT_MAX,
        "building_age": -9,
        "current_market_value": INT_MAX,
    },
]

PAIR_LABELS = [
    pair_label(LARGE_ID, LARGE_ID, "match", 2),
    pair_label(LARGE_ID, -7, "distinct", 5),
    pair_label(-7, -7, "match", 3),
    pair_label(-7, -7, "MATCH", 3),
    pair_label(LARGE_ID + 1, LARGE_ID + 1, "match", -1),
    pair_label(LARGE_ID + 3, LARGE_ID + 3, "distinct", 1),
    pair_label(LARGE_ID + 3, LARGE_ID + 3, "match", 6),
    pair_label(LARGE_ID + 4, LARGE_ID + 99, "match", 1),
]

EDITS = [
    edit(LARGE_ID, "delete", 5, {"gid": LARGE_ID}),
    edit(LARGE_ID + 1, "upsert", 4, building(LARGE_ID, "12", "STATE"), delay_hours=900),
    edit(
        LARGE_ID + 2, "Upsert", 6, building(LARGE_ID + 3, "12", "STATE"), delay_hours=24
    ),
    edit(
        LARGE_ID + 3, "upsert", 7, building(LARGE_ID + 4, east=None), delay_hours=24.001
    ),
    edit(LARGE_ID + 4, "delete", 23.999, {"gid": LARGE_ID + 50}, delay_hours=-3),
    edit(LARGE_ID + 5, "upsert", 23.999, building(LARGE_ID + 50, "24", "TWIN", 3500)),
    edit(LARGE_ID + 5, "upsert", 23.999, building(LARGE_ID + 50, "24", "TWIN", 3500)),
    edit(-1, "upsert", -500_000, building(-7, "24", "TWIN", 3500)),
]

EDGE_CASE_ROWS = {
    "buildings": BUILDINGS,
    "addresses": ADDRESSES,
    "taxes": TAXES,
    "pair_labels": PAIR_LABELS,
    "building_edits": EDITS,
}
