"""A small edge-case dataset: nulls, ties, duplicates, malformed data and one hot customer key.

All names, texts, model responses and malformed payloads are synthetic test data.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_activity, make_arrow_table, timestamp_at, event
from touchloom.sources.dataset import TABLES

HOT_ID = "7c1e4b52-9a30-4d6f-8e21-5b0d3fa6c901"
IDS = [f"c{number}" for number in range(14)] + ["", "7", "C1", "o'1"]
NAMES = [None, "", " ", "Ada", "ada", "Ada ", " Ada", "Zoë", "Zoe\u0308", "{name}"]
NAMES += ["O'Brivane Trading"]
TEXTS = [
    None,
    "",
    " \t\r\n",
    "Email:",
    "late",
    "late\tparcel",
    "late parcel, LATE again",
    "<p>Order is <b>late</b></p>",
    "a<x\ny>b <<urgent>> 1 < 2 and 3 > 2 <open",
    "Tea &amp; cake &#8217; p{margin:0} {{a:b}} {none}",
    'quote " backslash \\ null \x00 separator \u2028 end',
    "\uffee wide",
    "\U0001f600 посылка задерживается 1234",
    " ".join(f"word{number}" for number in range(31)),
]
LONG_TEXTS = ["x" * 7992, "y" * 7993, "\U0001f600 " * 9000]
ENTRY_TIMES = [
    None,
    "",
    "1/5/2024 3:07:09 PM",
    "05.01.2024 15:07:09",
    "1/5/2024 12:00:00 AM",
    "12/31/2023 11:59:59 PM",
    "3/10/2024 2:30:00 AM",
    "2/30/2024 1:00:00 PM",
    "04/01/2024 09:44:53",
]
URLS = [
    None,
    "",
    "https://images.invalid/a.png",
    "https://images.invalid/a.png?expires=1708958279",
    "https://images.invalid/a.png?s=1&expires=1708958280",
    "https://images.invalid/a.png?expires=5&s=1",
    "https://images.invalid/a.png?expires=5\n",
    "https://images.invalid/a.png?expires=99999999999999999999999",
]
MALFORMED_PAYLOADS = [
    b"",
    b"null",
    b"42",
    b'[{"customerId":"c1"}]',
    b'{"customerId":"c1"',
    b'{"customerId":"c1"} trailing',
    b'{"customerId":"\xe9\xff"}',
    b'{"CustomerId":"c1"}',
    b'{"customerId":null}',
    b'{"trace":{"customerId":"c1"}}',
]
# Minutes from START, chosen to produce ties and gaps around the 30-minute and one-day boundaries.
MINUTE_OFFSETS = [
    0,
    0,
    0.01,
    15,
    30,
    60,
    90.001,
    1439.99,
    1440,
    1440.001,
    1470,
    2880,
    4400,
    -9000,
]


def tables() -> dict[str, list]:
    rng = random.Random(5)
    choice = rng.choice

    def sample_customer() -> tuple[str, str | None]:
        if rng.random() < 0.35:
            return HOT_ID, "Guest"
        customer_id = choice(IDS)
        return customer_id, (
            choice(NAMES) if rng.random() < 0.15 else f"Name of {customer_id}"
        )

    def with_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    def make_crm_export() -> list:
        rows = []
        for number in range(40):
            for version in range(1, choice([2, 2, 3, 4])):
                customer_id, name = sample_customer()
                links = [None, (None, name), (f"{{{customer_id.upper()}}}", name)]
                rows.append(
                    make_activity(
                        f"a{number}",
                        choice(links + [(customer_id, name)] * 5),
                        choice(TEXTS),
                        version,
                        createdon=timestamp_at(choice(MINUTE_OFFSETS)),
                        modifiedon=timestamp_at(choice([-9000, -7200, 0])),
                        subject=choice([None, "", "Refund"]),
                        parentactivityid=choice(
                            [None, "gone", *(f"a{n}" for n in range(20))]
                        ),
                        torecipients=choice([None, [], [None, "a@mail.invalid"]]),
                        directioncode=choice([None, False, False, True, True]),
                        category=choice([None, "refund", "delivery"]),
                    )
                )
        return with_duplicates(rows)

    def make_events(make_fields) -> list:
        def make_payload():
            if rng.random() < 0.15:
                return choice(MALFORMED_PAYLOADS)
            customer_id, name = sample_customer()
            fields = {
                key: value
                for key, value in make_fields(name).items()
                if rng.random() < 0.9
            }
            return {"customerId": 7 if customer_id == "7" else customer_id, **fields}

        shards = [0, 0, 0, 1, 5]
        return with_duplicates(
            [
                event(n, choice(MINUTE_OFFSETS), make_payload(), choice(shards))
                for n in range(160)
            ]
        )

    def make_responses(make_body, make_context) -> list:
        rows = []
        for call_id in range(60):
            body = json.dumps(make_body())
            invalid_bodies = [
                None,
                "<html>",
                "[]",
                "{}",
                '{"choices":[],"data":"none"}',
                body[:-1],
            ]
            status = choice([None, 429, 502] + [200] * 9)
            rows.append(
                (
                    call_id,
                    timestamp_at(choice(MINUTE_OFFSETS)),
                    *make_context(),
                    status,
                    choice(invalid_bodies + [body] * 12),
                )
            )
        return with_duplicates(rows)

    def make_chat_body() -> dict:
        completion = {
            "finish_reason": choice(["stop", "length"]),
            "message": {"content": choice(TEXTS)},
        }
        usage = {"prompt_tokens": choice([None, 12, "12", 1.5]), "completion_tokens": 3}
        return {
            "choices": [completion, choice([5, completion])],
            "usage": choice([None, usage, usage]),
        }

    def make_touchpoint(texts: list) -> tuple:
        return (
            choice(ENTRY_TIMES),
            *sample_customer(),
            choice([None, "", "Refund"]),
            choice(texts),
        )

    def make_feedback() -> tuple:
        customer_id, name = sample_customer()
        feedback_customer_id = (
            customer_id if customer_id < "c4" else choice([None, "orphan"])
        )
        return name, feedback_customer_id, choice(TEXTS), choice(URLS)

    def make_request(request_id: int) -> tuple:
        customer_id, _ = sample_customer()
        id_variants = [customer_id] * 4 + [f" {{{customer_id.upper()}}}", "nobody"]
        return request_id, timestamp_at(choice(MINUTE_OFFSETS)), choice(id_variants)

    return {
        "crm_emails": make_crm_export(),
        "crm_tasks": make_crm_export(),
        "crm_phonecalls": make_crm_export(),
        "touchpoint_events": make_events(
            lambda name: {
                "entryTime": choice(ENTRY_TIMES),
                "regarding": choice([name] * 9 + ["Newcomer"]),
                "subject": None,
                "description": choice(TEXTS * 4 + LONG_TEXTS),
            }
        ),
        "feedback_events": make_events(
            lambda name: {
                "Customer": name,
                "GeneratedText": choice(TEXTS[:3]),
                "imageUrl": choice(URLS),
            }
        ),
        "activity_touchpoints": with_duplicates(
            [make_touchpoint(TEXTS) for _ in range(220)]
        )
        + [make_touchpoint(LONG_TEXTS) for _ in range(6)] * 2
        + [
            (None, f"n{n}", name, None, text)
            for n, name in enumerate(NAMES)
            for text in TEXTS[:2]
        ],
        "generated_text": with_duplicates([make_feedback() for _ in range(80)]),
        "chat_responses": make_responses(make_chat_body, sample_customer),
        "image_responses": make_responses(
            lambda: {"data": [{"url": choice(URLS)}, {"url": "second"}]},
            lambda: [rng.randrange(40)],
        ),
        "feedback_requests": with_duplicates(
            [make_request(request_id) for request_id in range(150)]
        ),
        "erasure_requests": with_duplicates(
            [
                (n, timestamp_at(n), requested_id)
                for n, requested_id in enumerate(
                    [" {C1}", "c1", "c2", "n3", "", "nobody"]
                )
            ]
        ),
    }


def write(folder: Path, rows_by_table: dict[str, list]) -> str:
    """Write every table as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for table, schema in TABLES.items():
        arrow_table = make_arrow_table(rows_by_table.get(table, []), schema)
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    return str(folder)
