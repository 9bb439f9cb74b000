"""Schemas of the source datasets."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A source file column: a string of at most ``width`` characters, or a 32-bit integer.

    Trailing spaces are not part of the value of a ``padded`` field.
    """

    name: str
    width: int | None = None
    padded: bool = False

    @property
    def sql_type(self) -> str:
        return "int" if self.width is None else "string"


# Columns of the assessor's tax roll in file order, with the declared widths of string columns.
TAX_FIELDS = (
    Field("pin", 14, padded=True),
    Field("mailing_address", 50),
    Field("property_location", 50),
    Field("township", 13),
    Field("property_class"),
    Field("property_class_description", 150),
    Field("triennial", 4),
    Field("land_square_footage"),
    Field("building_square_footage"),
    Field("neighborhood", 3),
    Field("tax_code", 5, padded=True),
    Field("current_land"),
    Field("current_building"),
    Field("current_total"),
    Field("current_market_value"),
    Field("prior_land"),
    Field("prior_building"),
    Field("prior_total"),
    Field("prior_market_value"),
    Field("residence_type", 25),
    Field("building_use", 15),
    Field("number_of_apartments"),
    Field("exterior_construction", 15),
    Field("full_baths"),
    Field("half_baths"),
    Field("basement_description", 30),
    Field("attic_description", 25),
    Field("fireplaces"),
    Field("garage_description", 20),
    Field("building_age"),
    Field("pass"),
    Field("assessment_year"),
)
TAX_COLUMNS = {field.name: field.sql_type for field in TAX_FIELDS}

# Attributes of the footprint and address point layers.
BUILDING_ATTRIBUTES = {
    "label_hous": "string",
    "unit_name": "string",
    "pre_dir1": "string",
    "st_name1": "string",
    "suf_dir1": "string",
    "st_type1": "string",
    "x_coord": "double",
    "y_coord": "double",
    "year_built": "bigint",
    "stories": "bigint",
    "bldg_condi": "string",
}
ADDRESS_ATTRIBUTES = {
    "addrnocom": "string",
    "stnamecom": "string",
    "uspspn": "string",
    "uspsst": "string",
    "zip5": "string",
    "longitude": "double",
    "latitude": "double",
    "pin": "string",
}

# Parts concatenated into each layer's address string, and that string's declared width.
BUILDING_ADDRESS_PARTS = (
    "label_hous",
    "unit_name",
    "pre_dir1",
    "st_name1",
    "suf_dir1",
    "st_type1",
)
BUILDING_CITY = "CHICAGO IL"
BUILDING_ADDRESS_WIDTH = 60
CANONICAL_ADDRESS_PARTS = ("addrnocom", "stnamecom", "uspspn", "uspsst", "zip5")
CANONICAL_ADDRESS_WIDTH = 171

# Schemas of the Parquet tables in a data directory. Timestamps are UTC, stored without a time zone.
INPUT_TABLES = {
    "addresses": {"gid": "bigint", **ADDRESS_ATTRIBUTES},
    "buildings": {"gid": "bigint", **BUILDING_ATTRIBUTES, "geom": "binary"},
    "taxes": TAX_COLUMNS,
    "address_terms": {"term": "string", "term_kind": "string", "short_form": "string"},
    "pair_labels": {
        "messy_id": "bigint",
        "canonical_id": "bigint",
        "label": "string",
        "label_round": "int",
    },
    "building_edits": {
        "edit_id": "bigint",
        "gid": "bigint",
        "edit_kind": "string",
        "edited_at": "timestamp_ntz",
        "published_at": "timestamp_ntz",
        **BUILDING_ATTRIBUTES,
        "geom": "binary",
    },
    "source_archives": {
        "archive_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "fetched_at": "timestamp_ntz",
        "zip_bytes": "binary",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
