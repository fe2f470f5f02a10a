"""Small edge-case extracts with mostly dirty data and hot keys that cover a third of the rows.

All invalid values and corrupt files are synthetic.
"""

import random
from collections.abc import Callable, Mapping, Sequence

from tests import builders as make
from tests.builders import uid
from tillstar.schema import STORE_TYPES

MISSING = [None, "", "NULL", "None", "nAn", " null", "N/A"]
INVALID_UUIDS = [
    *MISSING,
    uid(3).upper(),
    uid(4) + " ",
    uid(5) + "\n",
    uid(6)[:-1],
    "ÄB-12",
]
DATES = [
    *MISSING,
    *[
        "2021-3-7",
        " 2021/03/07 ",
        "3/7/2021",
        "2021 MARCH 7",
        "Mar 2021 07",
        "7 march 2021",
    ],
    *[
        "March 7, 2021",
        "20210307",
        "2021-03-07 9:05:00",
        "2021-03-07 24:00:00",
        "2021-02-29",
    ],
    *[
        "1677-12-31",
        "1678-01-01",
        "2261-12-31",
        "9999-01-01",
        "Sept 2021 07",
        "2021-03-07\n",
    ],
    *["2021.03.07", "?2021-03-07", "２０２１-03-07"],
]
NUMBERS = [
    *MISSING,
    "J78",
    "3.5",
    "-4",
    "1,50",
    ".5",
    "5.",
    ".",
    "1.2.3",
    "40000",
    "9" * 12,
]

DIRTY_USER_VALUES = {
    "user_uuid": INVALID_UUIDS,
    "first_name": [*MISSING, "é" * 255, "x" * 256],
    "date_of_birth": DATES,
    "join_date": DATES[:12],
    "email_address": [*MISSING, "nobody", " USER1@example.com ", "@"],
    "country": [None, "Germany", "united kingdom"],
    "phone_number": [
        *MISSING,
        "+44(0)20 7946 0958",
        "020\t7946 0958 x123",
        "+49 30 901820",
    ],
}
DIRTY_CARD_VALUES = {
    "card_number": [*MISSING, "??", f"?{3:016d}", f" {4:016d}", "9" * 19],
    "expiry_date": [*MISSING, "expiry_date", "13/25", "1/25", "02/20"],
    "card_provider": [None, "Test (plus) \\ gold"],
    "date_payment_confirmed": [text for text in DATES if (text or "").isprintable()][
        :-1
    ],
}
DIRTY_STORE_VALUES = {
    "store_code": [*MISSING, "st-1", "ST-3"],
    "store_type": [None, "local", "Outlet "],
    "staff_numbers": NUMBERS,
    "opening_date": DATES[:14],
    "locality": [*MISSING, "Köln", "Köln", "x" * 256],
    "continent": ["eeEurope", "eeAmerica", "eeAsia"],
    "country_code": [None, "gb", "DE "],
    "longitude": [*NUMBERS, "9" * 400],
}
DIRTY_PRODUCT_VALUES = {
    "product_code": [*MISSING, "p-1", "P-3"],
    "product_name": [None, 'Kettle, "large"\nwith lid'],
    "product_price": [
        *MISSING,
        "£1,299.00",
        "€0.00005",
        "$1.005",
        "9.99",
        "£",
        "£1.2.3",
    ],
    "weight": [
        *MISSING,
        "12 x 100g",
        "2 x 70kg",
        "77g .",
        "16oz",
        "0x5g",
        "-4e1",
        "1e999kg",
    ],
    "category": [None],
    "date_added": DATES[:10],
    "product_uuid": INVALID_UUIDS,
    "removed": [None, "REMOVED", "removed "],
}
DIRTY_SALE_VALUES = {
    "date_uuid": INVALID_UUIDS,
    "sale_year": [*MISSING, "1677", "2011", "21", " 2020"],
    "sale_month": [None, "13", "0", "003"],
    "sale_day": ["32", "7 "],
    "time_of_day": [None, "9:5:0", "24:00:00", "12:00", "12:00:60", "12:00:00.5"],
    "time_period": MISSING,
}
DIRTY_ORDER_VALUES = {
    "date_uuid": [*INVALID_UUIDS, uid(9999)],
    "user_uuid": [*INVALID_UUIDS, uid(9999)],
    "card_number": [*MISSING, f"?{1:016d}"],
    "store_code": [*MISSING, "st-1", "ST-1 "],
    "product_code": [*MISSING, "p-2"],
    "product_quantity": [None, 0, -3, 32767, 32768, -32768, -32769, 2**40],
}

RecordFactory = Callable[[int], dict]


def _make_dirty_records(
    factory: RecordFactory, n_valid: int, dirty_values: Mapping[str, Sequence]
) -> list[dict]:
    """Build valid records plus one per dirty value, a few duplicates and an empty record."""
    overrides = [{}] * n_valid + [
        {name: value} for name, values in dirty_values.items() for value in values
    ]
    rows = [factory(number) | override for number, override in enumerate(overrides, 1)]
    return [*rows, *rows[::9], {}]


def _with_hot_key(rows: list[dict], column: str) -> list[dict]:
    """Add exact and conflicting duplicates so the second row's key covers a third of the rows."""
    return rows + [rows[1] | {column: f"rival {n % 3}"} for n in range(len(rows) // 2)]


def _make_source_payloads(
    cards: list, stores: list, products: list, sales: list
) -> dict[str, list[dict]]:
    renewed_cards = [make.card(number, expiry_date="01/33") for number in (1, 5, 900)]
    card_files = [
        make.pdf(make.card_page(cards[:30]), "", make.card_page(cards[30:60])),
        make.pdf(make.card_page(renewed_cards, ["expiry_date", "note", "card_number"])),
        make.pdf(make.card_page(cards[60:90] + cards[:1])),
        make.pdf(make.card_page(renewed_cards))[:-9],
        make.pdf(make.card_page([])),
        b"",
    ]
    repriced_products = [
        make.product(number, product_price="€7.125") for number in (1, 5, 900)
    ]
    product_files = [
        make.product_file(*products[3:], line_end="\r\n"),
        make.product_file(*repriced_products)
        + "\n7,Short,£1\n8,a,£1,1kg,c,d,e,,,P-901,extra\n",
        make.product_file(make.product(5, product_price="$3")),
        "x" + make.product_file(*repriced_products),
        make.product_file(),
        "",
    ]
    corrected_sales = [
        make.sale(number, "2022-12-31 23:59:59") for number in (1, 7, 9999, 5000)
    ]
    sale_files = [
        make.sale_document(*sales[100:], by_column=True),
        make.sale_document(*corrected_sales),
        make.sale_document(*corrected_sales)[:-1],
        *["[]", "{}", "7", '{"year": {"a": 2020}, "other": {"b": null}}', ""],
    ]
    relocated_stores = [record | {"locality": "Newtown"} for record in stores[:4]]
    responses = [
        *(
            make.store_response(0, "Too many requests", 429)
            for _ in range(len(stores) // 2)
        ),
        *(
            make.store_response(1, body)
            for body in ('{"store_code": "ST', "[]", None, "{} x")
        ),
        *(
            make.store_response(number, record)
            for number, record in enumerate(relocated_stores + stores[6:])
        ),
        make.store_response(2, make.store(2), day=9),
        make.store_response(
            900, make.store(900, staff_numbers=7, hours={"open": 9}, tags=[], new=True)
        ),
        make.store_response(901, None, None),
    ]

    def make_file_records(bodies: list) -> list[dict]:
        payloads = [*bodies, None, bodies[1]]
        return [
            make.delivered(body, day=3 - index % 2)
            for index, body in enumerate(payloads)
        ]

    return {
        "card_pdf_files": make_file_records(card_files),
        "product_csv_files": make_file_records(product_files),
        "sale_time_files": make_file_records(sale_files),
        "store_responses": responses,
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all ten input tables deterministically."""
    rng = random.Random(1)

    def make_user(n: int) -> dict:
        email_override = {"email_address": "none@example.com"} if n % 3 == 0 else {}
        country_override = (
            {"country": "Germany", "country_code": [None, "DE"][n % 8 > 0]}
            if n % 2
            else {}
        )
        return (
            make.user(n, join_date=f"{2018 + n % 4}-{1 + n % 12}-9")
            | email_override
            | country_override
        )

    def make_store(n: int) -> dict:
        store_type = STORE_TYPES[n % 5 - 2]
        country = ["GB", "DE", "US"][n % 3]
        return make.store(
            n, store_type=store_type, country_code=country, staff_numbers=str(n % 7)
        )

    def make_product(n: int) -> dict:
        price = f"{'£€$'[n % 3]}{n * 1.37:.2f}"
        return make.product(
            n, product_price=price, weight=f"{n * n}kg", category=f"c{n % 4}"
        )

    def make_sale(n: int) -> dict:
        year = rng.choice([2019, 2020, 2023, 2024])
        month = 1 + n % 11
        hour = n % 24
        return (
            make.sale(n)
            if n % 3 == 0
            else make.sale(n, f"{year}-{month}-28 {hour}:00:07")
        )

    def make_order(n: int) -> dict:
        def sample_skewed_key(max_key: int) -> int:
            return 1 if rng.random() < 1 / 3 else rng.randint(1, max_key)

        user_key = sample_skewed_key(100)
        return make.order(
            n * 3 - 500,
            date_uuid=uid(sample_skewed_key(260)),
            user_uuid=uid(user_key),
            card_number=f"{user_key + (n % 50 == 0):016d}",
            store_code=f"ST-{sample_skewed_key(100)}",
            product_code=f"P-{sample_skewed_key(90)}",
            product_quantity=rng.randint(1, 10),
        )

    cards = _make_dirty_records(make.card, 20, DIRTY_CARD_VALUES)
    stores = _make_dirty_records(make_store, 15, DIRTY_STORE_VALUES)
    products = _make_dirty_records(make_product, 20, DIRTY_PRODUCT_VALUES)
    # The last sale falls in the hour skipped by the US daylight saving time transition.
    sales = [
        *_make_dirty_records(make_sale, 200, DIRTY_SALE_VALUES),
        make.sale(255, "2020-03-08 02:30:00"),
    ]
    *orders, _ = _make_dirty_records(make_order, 900, DIRTY_ORDER_VALUES)
    orders += [{"level_0": 2**62}, *[orders[0]] * (len(orders) // 2)]
    rng.shuffle(orders)
    return {
        "raw_users": _with_hot_key(
            _make_dirty_records(make_user, 20, DIRTY_USER_VALUES), "address"
        ),
        "raw_cards": _with_hot_key(cards, "card_provider"),
        "raw_stores": _with_hot_key(stores, "address"),
        "raw_products": _with_hot_key(products, "product_name"),
        "raw_sale_times": _with_hot_key(sales, "time_period"),
        "raw_orders": orders,
        **_make_source_payloads(cards, stores, products, sales),
    }
