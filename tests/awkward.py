"""Random input tables with many ties, duplicates, nulls and boundary values.

All data is synthetic, including the corrupted files and responses.
"""

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from chargetrace.sources.schemas import ITEM_CELLS, ORDER_CELLS
from tests.support import (
    make_response_body,
    make_charge,
    make_report_file,
    make_edit,
    june,
    line,
    format_money,
    make_response,
    make_shipment,
    write_tables,
)

OWNERS = [1, 1, 1, 1, 2, 3, -4]
PRICES = [
    -35330,
    -35330,
    -70660,
    -52995,
    -105990,
    -1000,
    -2000,
    -3000,
    -3050,
    -3100,
    -3101,
    -5000,
    0,
    1000,
    35330,
]
FEES = [0, 0, 0, 0, 0, -1000, -2000, 1000]
MALFORMED_MONEY = [
    None,
    "",
    "  ",
    "N/A",
    "$--",
    "1.",
    ".5",
    "1.2345",
    "$5\n",
    "\t5",
    "+5",
    "1e3",
    "٥",
    "1234567890",
]
PARSEABLE_MONEY = [
    " $ 1,0,00 ",
    "-$0.00",
    "$-2",
    "999999999.999",
    "-999999999.999",
    "001.5",
]
INVALID_DATES = [
    None,
    "",
    "pending",
    "02/29/21",
    "31/12/20",
    "2021-6-1",
    "6/1/021",
    "6/1/1899",
    "2100-01-01",
    "6/1/21\n",
]
BOUNDARY_DATES = ["3/15/98", "1/1/69", "12/31/68", " 02/29/2020 ", "1900-01-01"]
TITLES = [
    None,
    "",
    "  ",
    "Pan",
    "Chef's knife",
    '12" lid, glass',
    '"Best" of Bob\'s',
    "back\\slash\ttab",
    "two\r\nlines\n",
    "🌿" * 60,
    "100% cotton %s {}",
    "a title that is cut exactly at the' quote",
]
ACCOUNTS = ["SHOP Card"] * 7 + ["SHOP Card ", "shop card", "WORKSHOP Fund", "Checking"]
MERCHANTS = [
    "Web Shop",
    "WEB SHOP",
    "Web Shops",
    "Wab Shops #1",
    "Audio Club",
    "Transfer : Cash",
]
PAYEES = [None, *MERCHANTS, "42", "é", "a", "B"]
CATEGORIES = [
    ("c1", "Food", "Everyday"),
    ("c2", "Food", "Leisure"),
    ("c3", "Uncategorized", "System"),
]
FILE_NAMES = [
    "items.csv",
    "orders.csv",
    "items.CSV",
    "01-Jul-2021_to_31-Jul-2021.csv",
    "01-Jul-2021_to_31-Jul-2021 (1).csv",
    "01-Aug-2021_to_01-Aug-2021.csv",
    "03-Aug-2021_to_09-Sep-2021\n.csv",
    "05-Aug-2021_to_06-Aug-2021.csv",
    "01-Dec-2021_to_01-Nov-2021.csv",
    "31-Jun-2021_to_31-Jul-2021.csv",
    "01-JUL-2021_to_31-x_9-2021.csv",
    "01-Jan-2021_to_31-Jan-2021.csv.tmp",
]
EXTRA_HEADERS = [
    "",
    "order id",
    "Order-ID",
    "orderID",
    " PO Line #",
    "updatedBy",
    "Größe",
    "___",
    "x",
    "a1B,c",
    "x_2",
]
INVALID_RESPONSE_BODIES = [
    None,
    "",
    "null",
    "{}",
    '{"data":{}}',
    '{"data":{"transactions":{}}}',
    '{"data":[]}',
    "<html>",
    "[]",
]


def write_edge_case_tables(folder: Path, seed: int) -> Path:
    """Write a set of edge-case tables generated from ``seed``."""
    rng = Random(seed)
    lines = [_line(rng, line_id) for line_id in rng.sample(range(-20, 2000), 260)]
    shipments = [
        _random_shipment(rng, shipment_id)
        for shipment_id in rng.sample(range(-20, 2000), 220)
    ]
    ledger = _random_ledger(rng)
    files = [_random_download(rng, file_id, lines, shipments) for file_id in range(70)]
    files += [{**rng.choice(files), "file_id": file_id} for file_id in range(-8, 0)]
    responses = [
        _random_response(rng, response_id, ledger) for response_id in range(45)
    ]
    edits = [_random_edit(rng, edit_id, ledger) for edit_id in range(300)]
    confirmations = [
        {
            **row,
            "order_id": rng.choice(shipments)["order_id"] or "lost",
            "confirmed_at": _random_timestamp(rng),
        }
        for row in rng.choices(ledger, k=150)
    ]
    return write_tables(
        folder,
        item_report=[*lines, line(3000, "only here", None, None, owner_id=5)],
        order_report=[
            *shipments,
            *_parts(rng),
            make_shipment(3000, None, None, None, owner_id=6),
        ],
        ledger_txns=ledger,
        report_files=files,
        ledger_responses=responses + rng.choices(responses, k=10),
        ledger_edits=edits + rng.choices(edits, k=40),
        confirmed_matches=confirmations,
        budget_categories=[
            dict(zip(("category_id", "category_name", "group_name"), row))
            for row in CATEGORIES
        ],
    )


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2021, 6, 1) + timedelta(
        days=rng.randint(-21, 21), microseconds=rng.choice([-1, 0, 0, 1])
    )


def _random_money(rng: Random, prices: list[int]) -> str | None:
    return (
        rng.choice(MALFORMED_MONEY + PARSEABLE_MONEY)
        if rng.random() < 0.12
        else format_money(rng.choice(prices))
    )


def _order(rng: Random) -> tuple[str | None, str | None]:
    order_number = rng.randint(-12, 32)
    order_date = june(order_number + (rng.random() < 0.1))
    date_strings = [
        order_date.isoformat(),
        order_date.strftime("%m/%d/%y"),
        f" {order_date.month}/{order_date.day}/{order_date.year}",
    ]
    order_id = (
        rng.choice([None, "", " "]) if rng.random() < 0.06 else f"W{order_number}"
    )
    return order_id, rng.choice(
        rng.choices([date_strings, INVALID_DATES, BOUNDARY_DATES], [90, 9, 1])[0]
    )


def _line(rng: Random, line_id: int) -> dict:
    item_fields = {
        "title": rng.choice(TITLES),
        "category": rng.choice([None, "Toys", "Tools", "(fees)"]),
    }
    subtotals = {
        "item_subtotal": _random_money(rng, PRICES),
        "item_subtotal_tax": _random_money(rng, [0, -70]),
    }
    metadata = {"owner_id": rng.choice(OWNERS), "loaded_at": _random_timestamp(rng)}
    return line(
        line_id,
        *_order(rng),
        _random_money(rng, PRICES),
        **item_fields,
        **subtotals,
        **metadata,
    )


def _random_shipment(rng: Random, shipment_id: int) -> dict:
    fees = {
        name: _random_money(rng, FEES)
        for name in ("shipping_charge", "total_promotions")
    }
    metadata = {
        "owner_id": rng.choice(OWNERS),
        "loaded_at": _random_timestamp(rng),
        "shipment_date": _order(rng)[1],
    }
    return make_shipment(
        shipment_id, *_order(rng), _random_money(rng, PRICES), **fees, **metadata
    )


def _parts(rng: Random) -> list[dict]:
    """Generate shipments that match a charge only when summed in pairs."""
    return [
        make_shipment(
            shipment_id,
            f"P{rng.randint(1, 4)}",
            june(rng.randint(1, 25)),
            rng.choice([-400, -700, -1000]),
        )
        for shipment_id in rng.sample(range(2000, 2100), 20)
    ]


def _random_ledger(rng: Random) -> list[dict]:
    splits = [
        {"amount": -1000, "memo": "gift"},
        {"amount": None, "memo": " "},
        {"amount": -2000, "memo": None},
        None,
    ]
    ledger = [
        make_charge(
            f"{rng.choice('tTé🌿')}{i}",
            june(rng.randint(-25, 38)),
            rng.choice([*PRICES, -1400, -4000, -6000, -36330, -(10**15) + 1]),
            owner_id=rng.choice([*OWNERS, 7]),
            account_name=rng.choice(ACCOUNTS),
            payee_name=rng.choice(PAYEES),
            category_id=rng.choice([None, "c1", "c2", "c3", "gone"]),
            category_name=rng.choice(["Uncategorized"] * 4 + [None, "Food", "Split"]),
            memo=rng.choice([None, None, "", " ", "mine", "Pan"]),
            approved=rng.random() < 0.25,
            flag_color=rng.choice([None, None, "red", "Red", "blue"]),
            subtransactions=rng.choice(
                [None, [], [], rng.choices(splits, k=rng.randint(1, 3))]
            ),
            loaded_at=_random_timestamp(rng),
        )
        for i in range(420)
    ]
    for _ in range(25):
        source_txn, target_txn = rng.choices(ledger[:60], k=2)
        source_txn["transfer_transaction_id"] = target_txn["txn_id"]
        if rng.random() < 0.6:
            target_txn.update(
                transfer_transaction_id=source_txn["txn_id"],
                owner_id=source_txn["owner_id"],
            )
            target_txn["amount"] = rng.choice([-source_txn["amount"], 5])
    for series in range(6):
        days = [
            -200 + sum(rng.choices([26, 27, 30, 30, 30, 33], k=step))
            for step in range(rng.randint(2, 6))
        ]
        fields = {
            "payee_name": "Audio Club",
            "category_name": "Music",
            "approved": True,
        }
        for i, day in enumerate(days + days[:1]):
            ledger.append(
                make_charge(f"s{series}-{i}", june(day), -1000 - series, **fields)
            )
    return ledger


def _random_download(
    rng: Random, file_id: int, lines: list[dict], shipments: list[dict]
) -> dict:
    rows, columns = rng.choice([(lines, ITEM_CELLS), (shipments, ORDER_CELLS)])
    header = [
        rng.choice([str.title, str.upper])(name.replace("_", " "))
        for name in columns
        if rng.random() > 0.03
    ]
    header += rng.choices(EXTRA_HEADERS, k=rng.randint(0, 4))
    rng.shuffle(header)
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}", "\r\n\n"]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\n"]), quoting=quoting
    )
    writer.writerow(header)
    for row in rng.choices(rows[:30], k=rng.randint(0, 40)):
        cells = [row.get(name.lower().replace(" ", "_")) for name in header]
        writer.writerow(
            rng.choices([cells, cells[1:], [*cells, ""], [""]], [30, 1, 1, 1])[0]
        )
    full_csv = buffer.getvalue()
    truncated_csv = full_csv[: rng.randrange(len(full_csv))]
    (content,) = rng.choices(
        [full_csv, truncated_csv, full_csv.rstrip(), "\n", None], [8, 6, 2, 1, 1]
    )
    metadata = {"owner_id": rng.choice(OWNERS), "modified_at": _random_timestamp(rng)}
    return make_report_file(file_id, content, rng.choice(FILE_NAMES), **metadata)


def _random_response(rng: Random, response_id: int, ledger: list[dict]) -> dict:
    owner_id = rng.choice(OWNERS)
    overrides = [
        {},
        {},
        {},
        {"memo": None},
        {"memo": ""},
        {"approved": True},
        {"category_id": "c9"},
    ]
    transactions = [
        {**row, **rng.choice(overrides)}
        for row in rng.sample(ledger[:120], rng.randint(0, 60))
    ]
    valid_body = make_response_body(
        transactions, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    malformed_bodies = [
        valid_body[: rng.randrange(len(valid_body))],
        valid_body[:-1],
        f"{valid_body}}}",
        f"{valid_body} x",
        f"[{valid_body}]",
        *INVALID_RESPONSE_BODIES,
    ]
    json_text = valid_body if rng.random() < 0.6 else rng.choice(malformed_bodies)
    status = rng.choice([200] * 8 + [None, 502])
    return make_response(
        response_id,
        json_text,
        owner_id=owner_id,
        fetched_at=_random_timestamp(rng),
        http_status=status,
    )


def _random_edit(rng: Random, edit_id: int, ledger: list[dict]) -> dict:
    row = rng.choice(ledger[:25])
    field_name = rng.choice(
        [
            "memo",
            "memo",
            "flag_color",
            "category_name",
            "approved",
            "approved",
            "cleared",
        ]
    )
    values = (
        [None, "true", "false", "TRUE"]
        if field_name == "approved"
        else [None, "", "red", "mine"]
    )
    new_value = rng.choice(values)
    # This range includes the hour that daylight saving time skips in some time zones.
    offset = timedelta(
        seconds=150 * rng.randint(0, 150), microseconds=rng.randint(0, 1)
    )
    metadata = {
        "owner_id": row["owner_id"] if rng.random() < 0.9 else 2,
        "received_at": _random_timestamp(rng),
    }
    return make_edit(
        edit_id,
        row["txn_id"],
        field_name,
        new_value,
        datetime(2021, 3, 14, 1) + offset,
        **metadata,
    )
