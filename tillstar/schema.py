"""Input schemas and star schema table definitions."""

from dataclasses import dataclass


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_FILE_METADATA_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
}

# Column types of every input table. Dirty fields are strings, so no values are lost on read.
INPUT_SCHEMAS: dict[str, dict[str, str]] = {
    "raw_users": {
        "row_index": "bigint",
        **_string_fields(
            "first_name", "last_name", "date_of_birth", "email_address", "address"
        ),
        **_string_fields(
            "country", "country_code", "phone_number", "join_date", "user_uuid"
        ),
    },
    "raw_cards": _string_fields(
        "card_number", "expiry_date", "card_provider", "date_payment_confirmed"
    ),
    "raw_stores": {
        "row_index": "bigint",
        **_string_fields(
            "address", "longitude", "lat", "locality", "store_code", "staff_numbers"
        ),
        **_string_fields(
            "opening_date", "store_type", "latitude", "country_code", "continent"
        ),
    },
    "raw_products": {
        "row_index": "bigint",
        **_string_fields("product_name", "product_price", "weight", "category", "ean"),
        **_string_fields("date_added", "product_uuid", "removed", "product_code"),
    },
    "raw_sale_times": {
        "row_index": "bigint",
        **_string_fields(
            "time_of_day",
            "sale_month",
            "sale_year",
            "sale_day",
            "time_period",
            "date_uuid",
        ),
    },
    "raw_orders": {
        "level_0": "bigint",
        "row_index": "bigint",
        **_string_fields(
            "date_uuid", "first_name", "last_name", "user_uuid", "card_number"
        ),
        **_string_fields("store_code", "product_code", "col_1"),
        "product_quantity": "bigint",
    },
    "card_pdf_files": {**_FILE_METADATA_SCHEMA, "file_body": "binary"},
    "product_csv_files": {**_FILE_METADATA_SCHEMA, "file_body": "string"},
    "sale_time_files": {**_FILE_METADATA_SCHEMA, "file_body": "string"},
    "store_responses": {
        "response_id": "bigint",
        "store_number": "bigint",
        "received_at": "timestamp_ntz",
        "status_code": "int",
        "response_body": "string",
    },
}

FILE_METADATA_COLUMNS = tuple(_FILE_METADATA_SCHEMA)

WEB_STORE_TYPE = "Web Portal"
STORE_TYPES = ("Local", "Mall Kiosk", "Outlet", "Super Store", WEB_STORE_TYPE)

# Supported currency symbols, mapped to their ISO codes.
CURRENCIES = {"£": "GBP", "€": "EUR", "$": "USD"}


def input_schema(name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in INPUT_SCHEMAS[name].items()
    )


@dataclass(frozen=True)
class Table:
    """Definition of a fact or dimension table in the star schema.

    Attributes:
        name: Published table name.
        extract: Name of the raw source table.
        key: Primary key. A dimension's key has the same name as its foreign key in the fact table.
        columns: Column names, in order.
        uuids: Columns that must contain a UUID; published in lower case.
        smallints: Columns that must fit in a 16-bit integer.
        short_texts: Columns limited to 255 characters.
        sized_texts: Columns whose database type is sized to their longest value.
    """

    name: str
    extract: str
    key: str
    columns: tuple[str, ...]
    uuids: tuple[str, ...] = ()
    smallints: tuple[str, ...] = ()
    short_texts: tuple[str, ...] = ()
    sized_texts: tuple[str, ...] = ()

    @property
    def raw_name(self) -> str:
        """Name of the table that stores the raw extract."""
        return f"{self.name}_raw"

    @property
    def rejects_name(self) -> str:
        """Name of the table that stores rejected rows and their rejection reasons."""
        return f"{self.name}_rejected"


USERS = Table(
    name="dim_users",
    extract="raw_users",
    key="user_uuid",
    columns=(
        "user_uuid",
        "first_name",
        "last_name",
        "date_of_birth",
        "email_address",
        "address",
        "country",
        "country_code",
        "phone_number",
        "join_date",
    ),
    uuids=("user_uuid",),
    short_texts=("first_name", "last_name"),
    sized_texts=("country_code",),
)

CARDS = Table(
    name="dim_card_details",
    extract="raw_cards",
    key="card_number",
    columns=("card_number", "expiry_date", "card_provider", "date_payment_confirmed"),
    sized_texts=("card_number", "expiry_date"),
)

STORES = Table(
    name="dim_store_details",
    extract="raw_stores",
    key="store_code",
    columns=(
        "store_code",
        "store_type",
        "staff_numbers",
        "opening_date",
        "address",
        "locality",
        "continent",
        "country_code",
        "longitude",
        "latitude",
    ),
    smallints=("staff_numbers",),
    short_texts=("locality", "continent"),
    sized_texts=("store_code", "country_code"),
)

PRODUCTS = Table(
    name="dim_products",
    extract="raw_products",
    key="product_code",
    columns=(
        "product_code",
        "product_name",
        "product_price",
        "currency",
        "weight",
        "weight_class",
        "category",
        "ean",
        "date_added",
        "product_uuid",
        "still_available",
    ),
    uuids=("product_uuid",),
    sized_texts=("ean", "product_code", "weight_class"),
)

# One row per sale, so this dimension is nearly as large as the fact table.
SALE_TIMES = Table(
    name="dim_date_times",
    extract="raw_sale_times",
    key="date_uuid",
    columns=("date_uuid", "date_timestamp", "time_period"),
    uuids=("date_uuid",),
)

# The order system guarantees that level_0 is never null and that rows sharing it are duplicates.
ORDERS = Table(
    name="orders_table",
    extract="raw_orders",
    key="level_0",
    columns=(
        "level_0",
        "date_uuid",
        "user_uuid",
        "card_number",
        "store_code",
        "product_code",
        "product_quantity",
    ),
    uuids=("date_uuid", "user_uuid"),
    smallints=("product_quantity",),
    sized_texts=("store_code", "card_number", "product_code"),
)

DIMENSIONS = (USERS, CARDS, STORES, PRODUCTS, SALE_TIMES)
STAR_TABLES = (*DIMENSIONS, ORDERS)
FOREIGN_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
