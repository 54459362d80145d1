"""Small synthetic versions of all input tables, with deliberate data quality issues.

Edge cases beyond typical data include provinces with reserved IDs and names, a fourth zone,
constant and extreme prices, ties of every kind and timestamps around a DST transition.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import (
    add_input_file,
    day,
    make_staged_line,
    make_order,
    payload,
    make_topic_record,
    make_response,
)

AREAS = [1, 2, 3, 4, 5, 6, 25]
COMMODITIES = [7, 8, 2**40]
DAYS = [day(n) for n in [-331, -330, -300, *range(20, 62)]]
DST_TRANSITION = datetime(2024, 3, 10, 2, 30)
INT_MAX = 2**31 - 1

BAD_PRICES = [None, 0, -5, -INT_MAX - 1, INT_MAX, 200_000]
BAD_CEILINGS = [
    None,
    "",
    "-",
    "0",
    "21.4",
    "21400.0",
    " 21.400",
    "21400\n",
    "9.999.999.999",
]
GOOD_CEILINGS = ["0021400", "2.147.483.647", "1"]
BAD_COLORS = [None, "", "grey", "GREEN", "red "]


def write_edge_case_tables(data_dir):
    """Write every input table, each as two files."""
    rng = Random(11)
    tables = {
        "provinces": _make_provinces(),
        "province_zones": [(1, 1), (2, 1), (3, 2), (4, 0), (5, 4), (77, 3), (1008, 2)],
        "commodities": _make_commodities(),
        "status_legend": _make_status_legend(),
        "staged_prices": _make_staged_prices(rng),
        "market_quotes": _make_market_quotes(rng),
        "price_payloads": _make_price_payloads(rng),
        "metadata_payloads": _make_metadata_payloads(rng),
        "price_file_lines": _make_price_file_lines(),
        "furniture_orders": [
            _make_random_order(rng, f"order-{n}", True) for n in range(60)
        ],
        "order_messages": _make_order_messages(rng),
    }
    for table_name, rows in (tables | _make_legacy_export(tables)).items():
        rng.shuffle(rows)
        add_input_file(data_dir, table_name, rows[::2])
        add_input_file(data_dir, table_name, rows[1::2])


def _maybe_inject_edge_case(rng, value, edge_cases, probability=0.04):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _make_provinces():
    return [
        (1, "Northcoast", "y"),
        (2, 'Isles, "Old"', "y"),
        (3, None, "n"),
        (4, "Nasional", "n"),
        (5, " Padded ", None),
        (6, "Long" * 70, "Y"),
        (9, "Silent", "not reported"),
        (25, "Uplands", "n"),
        (1008, "Squatter", "y"),
    ]


def _make_commodities():
    return [
        (7, "Rice", "Staples"),
        (7, "Rice", "Staples"),
        (2**40, "\U0001f336" * 255, None),
        (11, "x" * 256, "Staples"),
    ]


def _make_status_legend():
    texts = [
        "Aman: b",
        "Aman: a",
        "Aman: a",
        None,
        "Waspada",
        "Intervensi:",
        "tidak diketahui: ?",
    ]
    return [(text,) for text in texts]


def _make_staged_prices(rng):
    requests = [
        (price_date, commodity)
        for price_date in DAYS
        for commodity in COMMODITIES
        if rng.random() < 0.96
    ]
    for rerun in rng.choices(requests, k=50):
        requests.insert(rng.randrange(len(requests) // 2, len(requests)), rerun)
    mean_prices = {request: rng.gauss(20500, 500) for request in requests}
    lines = []
    for run_no, (price_date, commodity) in enumerate(requests):
        zones = _maybe_inject_edge_case(
            rng, [1007, 1008, 1009], [[25, 26, None], [1007, 1008, 1009, 1010]], 0.15
        )
        areas = [area for area in AREAS if rng.random() < 0.95] + zones + [1006]
        ceiling = rng.choice(["20.000", "20000"]) if price_date < day(40) else "21.400"
        for line_no, area in enumerate(areas, 2):
            price = (
                21000
                if area == 6
                else int(round(rng.gauss(mean_prices[price_date, commodity], 250), -2))
            )
            values = {
                "staged_at": DST_TRANSITION + timedelta(days=run_no - 100),
                "price_date": _maybe_inject_edge_case(rng, price_date, [None], 0.01),
                "area_id": _maybe_inject_edge_case(rng, area, [None, 1, 404], 0.02),
                "commodity_id": _maybe_inject_edge_case(rng, commodity, [None], 0.01),
                "avg_price": _maybe_inject_edge_case(rng, price, BAD_PRICES),
                "ceiling_text": _maybe_inject_edge_case(
                    rng, ceiling, BAD_CEILINGS + GOOD_CEILINGS, 0.06
                ),
                "disparity_pct": _maybe_inject_edge_case(
                    rng, round(price / 200 - 100, 2), [None]
                ),
                "color": _maybe_inject_edge_case(
                    rng, rng.choice(["green", "yellow", "red"]), BAD_COLORS
                ),
            }
            lines += [
                make_staged_line(run_no * 1000 - 5000, line_no, **values)
            ] * _maybe_inject_edge_case(rng, 1, [2, 3])
    return lines + [
        make_staged_line(2**40, n, avg_price=None if n < 4 else 1) for n in range(2, 6)
    ]


def _make_legacy_export(tables):
    """Export each run as a legacy load, omitting every tenth load's date rows and duplicating the rest."""
    lines_by_key = {
        (row["run_id"], row["line_no"]): row for row in tables["staged_prices"]
    }
    fact_rows = [
        (
            *key,
            *(row[column] for column in ("area_id", "commodity_id", "avg_price")),
            214,
            row["disparity_pct"],
            row["price_date"] and 2,
            {"green": 1, "yellow": 2, "red": 3}.get(row["color"]),
        )
        for key, row in lines_by_key.items()
    ]
    load_dates = dict.fromkeys(
        (load_id, row["price_date"]) for (load_id, _), row in lines_by_key.items()
    )
    return {
        "legacy_fact": fact_rows,
        "legacy_dim_date": [
            (load_id, 2 if price_date else 1, price_date)
            for load_id, price_date in load_dates
            if load_id % 10_000
        ]
        * 2,
        "legacy_dim_commodity": tables["commodities"] * 2,
        "legacy_dim_area": [*tables["provinces"], (1006, "Nasional", "None")] * 2,
        "legacy_dim_status": [(1, None, "Aman"), (2, "Intervensi: i", "Waspada")],
    }


def _make_market_quotes(rng):
    quotes = []
    for quote_id in range(900):
        quote = (
            quote_id,
            _maybe_inject_edge_case(
                rng, rng.choice(DAYS[::3]), [None, day(-400), day(90)]
            ),
            _maybe_inject_edge_case(rng, rng.choice(AREAS[:3]), [None, 404]),
            _maybe_inject_edge_case(rng, rng.choice(COMMODITIES), [None, 11]),
            _maybe_inject_edge_case(rng, rng.randrange(12), [None]),
            _maybe_inject_edge_case(
                rng, rng.choice([19000, 20000, 20001, 21000, 21001, 23000]), BAD_PRICES
            ),
            DST_TRANSITION,
        )
        quotes += [quote] * _maybe_inject_edge_case(rng, 1, [2])
    return quotes


MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"data": [{"id',
    "[]",
    "null",
    "{}",
    '{"data": {}}',
]


def _make_price_payloads(rng):
    payloads = []
    for payload_id in range(90):
        price_date = rng.choice(DAYS[-8:])
        commodity = rng.choice(COMMODITIES)
        body = make_response(
            zones=_maybe_inject_edge_case(rng, 3, [0, 2, 4], 0.3),
            settings=_maybe_inject_edge_case(rng, None, [0, 3, 5], 0.2),
            on=_maybe_inject_edge_case(
                rng,
                price_date.isoformat(),
                [None, "2024-02-30", "2024-2-3", "01/02/2024"],
                0.1,
            ),
            commodity=_maybe_inject_edge_case(
                rng, commodity, [str(commodity), None], 0.2
            ),
            price=_maybe_inject_edge_case(
                rng, 19000 + payload_id, ["19000", 19000.0, 1.5, 2**40, "n/a"], 0.3
            ),
        )
        body["data"] += _maybe_inject_edge_case(
            rng, [], [[body["data"][1] | {"province_id": 1007}], [{}]], 0.2
        )
        body["detail"]["status"]["status_aman"] = rng.choice(
            ["Aman: a", "Aman: ≤", None]
        )
        body |= _maybe_inject_edge_case(
            rng, {}, [{"detail": None}, {"detail": []}, {"request_data": 1}], 0.1
        )
        request = {
            "price_level_id": _maybe_inject_edge_case(rng, 3, [1], 0.1),
            "commodity_id": commodity,
            "period_date": _maybe_inject_edge_case(
                rng, f"{price_date:%d/%m/%Y}", ["31/02/2024", "1/2/2024"], 0.1
            ),
            "fetched_at": DST_TRANSITION + timedelta(hours=rng.randrange(4)),
        }
        payloads.append(
            payload(
                payload_id,
                _maybe_inject_edge_case(rng, body, MALFORMED_BODIES, 0.2),
                **request,
            )
        )
    return payloads


def _make_metadata_payloads(rng):
    def make_entry():
        return {
            "id": _maybe_inject_edge_case(
                rng, rng.choice([1, 3, 7, 50]), ["7", None, "new", 1.5, 2**70], 0.2
            ),
            "nama": rng.choice(["Rice", "Rice", "Northcoast", None]),
            "is_produsen": "y",
            "secctor_id_desc": _maybe_inject_edge_case(rng, "Staples", [None], 0.3),
        }

    return [
        (
            listing_id,
            rng.choice(["provinces", "commodities", "commodities", "markets"]),
            DST_TRANSITION + timedelta(hours=6 * rng.randrange(12)),
            _maybe_inject_edge_case(
                rng,
                json.dumps({"data": [make_entry() for _ in range(4)]}),
                MALFORMED_BODIES,
                0.2,
            ),
        )
        for listing_id in range(70)
    ]


def _make_price_file_lines():
    header = "date,area,commodity,price,ceiling,gap,colour"
    lines = [
        header,
        "2024-02-29,1,7,19000,20.000,-5.0,green",
        "2024-02-29,1,7,19000,20.000,-5.0,green",
        '"2024-03-01","2","7","21000","21.400,50","5","red"',
        "",
        header,
        "2024-02-30,1,7,19000,21.4,-5.0,yellow ",
        "29/02/2024,1,7,3.0, 20.000,n/a,",
        "2024-2-3,,7,99999999999,-,,grey",
        "2024-02-28,1,7",
        "2024-02-28,1,7,1,21400.0,3,green,more",
        ",,,,,,",
    ]
    return [(1, line_no, line) for line_no, line in enumerate(lines, 1)] + [
        (2, 1, lines[1])
    ]


def _make_random_order(rng, order_id, with_nulls=False):
    edge_cases = [None] if with_nulls else [1]
    return make_order(
        order_id,
        ts=1_710_021_600 + 900 * rng.randrange(40) + rng.choice([0, 0, 1, -1]),
        customer_id=_maybe_inject_edge_case(
            rng, rng.choice([1, 1, 2, 3, 4, 5, 2**62]), edge_cases, 0.1
        ),
        furniture=rng.choice(["Stool", "Shelf", "stool ", None]),
        color=rng.choice(["ash", 'two "tone"\\\n', "crème \U0001f6cb", "", None]),
        price=_maybe_inject_edge_case(
            rng, rng.choice([100, 200]), [INT_MAX, *edge_cases], 0.2
        ),
    )


def _make_order_messages(rng):
    orders = [_make_random_order(rng, f"order-{n}") for n in range(120)]
    resent_orders = [
        order | _maybe_inject_edge_case(rng, {}, [{"price": 5}, {"color": None}], 0.4)
        for order in orders[:40]
    ]
    invalid_overrides = [
        {"price": "100"},
        {"price": 100.0},
        {"price": 2**31},
        {"customer_id": None},
        {"customer_id": 2**63},
        {"order_id": 5},
        {"furniture": ["Stool"]},
        {"color": False},
        {"ts": -1},
        {"ts": 1_710_000_000_000},
    ]
    invalid_messages = [
        json.dumps(make_order() | override).encode() for override in invalid_overrides
    ]
    invalid_messages += [
        None,
        b"",
        b"\x80\xff",
        b'{"order_id": "cut',
        json.dumps([make_order()]).encode(),
    ]
    return [
        make_topic_record(
            3 * n,
            message,
            rng.choice([0, 0.5, 60, 600, 3600, 3600.9, 3601, -0.5]),
            n % 2,
        )
        for n, message in enumerate(orders + resent_orders + invalid_messages)
    ]
