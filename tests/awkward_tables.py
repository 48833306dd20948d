"""Small synthetic input tables with a high proportion of edge cases."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tallywatch.sources.schemas import COUNTERS

# The dates that the reports compare, with whole weeks missing in between. The feed also has a day
# without messages.
MESSAGE_DAYS = [date(2024, 1, d) for d in (2, 3, 16, 17, 19, 22, 23, 24, 29, 30, 31)]
FEED_DAYS = [date(2023, 12, 18), date(2024, 1, 26), *MESSAGE_DAYS]

USERS = [None, -(2**63), -1, 0, 2**63 - 1, *range(1, 40)]
OS_VALUES = [
    "iOS",
    "iOS",
    "Android",
    "Android",
    "ios",
    "iOS ",
    "",
    "1",
    "ｉＯＳ",
    "😀",
    None,
]
SOURCES = ["ads", "ads", "organic", "organic", "Ads", "", "ｚ", "😀", None]
ACTIONS = ["view"] * 6 + ["like"] * 3 + ["View", "like ", "", None]
DELAYS = [
    timedelta(seconds=s)
    for s in [0] * 8 + [1, 900, -300, -7200, 3600, 86400, 20 * 86400]
]

VALID_FEED_FIELDS = ["7", "2024-01-30 08:05:09", "view", "iOS", "1", "30", "ads"]
VALID_MESSAGE = {
    "user_id": 7,
    "receiver_id": 8,
    "time": "2024-01-30 08:05:09",
    "os": "X",
    "age": 3,
}
# Deliberately malformed field values.
EDGE_CASE_FIELDS = [
    *(
        "",
        r"\N",
        "user_id",
        "-0",
        "007",
        "+1",
        " 1",
        "1.0",
        "١",
        "2147483648",
        str(2**63),
        '"x',
    ),
    *(
        "2024-02-30 00:00:00",
        "2024-02-29 23:59:59",
        "2024-01-30 24:00:00",
        "2024-1-30 08:05:09",
    ),
    *(
        "2024-01-30 08:05:60",
        "2024-01-30T08:05:09",
        "0000-01-01 00:00:00",
        "1\n",
        "like",
        "LIKE",
    ),
]
EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "true",
        '"7"',
        '""',
        "7.0",
        "7e0",
        "-0",
        "07",
        "NaN",
        "[7]",
        '{"a":1,"a":2}',
    ),
    *(
        "2147483648",
        str(-(2**63)),
        str(2**63),
        '"2024-02-30 00:00:00"',
        r'"\u00e9\t"',
        "'x'",
    ),
    *(
        '{"b":{"a":1,"a":2}}',
        '{"b":{"a":1,"a":2},"c":1}',
        "[[1,]]",
        "[{]}",
        r'"[\"{"',
        "[NaN]",
    ),
    *("1" * 1200, "0." + "1" * 1200, f'"{"x" * 1200}"', "[" * 1100 + "]" * 1100),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "feed_actions": _generate_events(
            rng, 2500, FEED_DAYS, action=ACTIONS, source=SOURCES
        ),
        "message_actions": _generate_events(
            rng, 900, MESSAGE_DAYS, receiver_id=[*USERS, 500, 501]
        ),
        "feed_export": _make_export_rows(_generate_feed_lines()),
        "message_export": _make_export_rows(_generate_message_lines()),
        "slice_report_history": _history(rng),
        "job_runs": _generate_job_runs(rng),
        "incident_labels": _generate_tickets(rng),
        "outbox_history": [
            _random_outbox_entry(rng) | {"entry_id": entry_id} for entry_id in range(60)
        ],
        "delivery_receipts": [
            _random_receipt(rng) | {"receipt_id": receipt_id}
            for receipt_id in range(150)
        ],
    }


def _random_timestamp(rng: random.Random, days: list[date]) -> datetime:
    """Return a timestamp near midnight or noon, often on a bucket's first or last microsecond."""
    bucket_index = rng.choice([0, 1, *range(42, 52), 95])
    offset_seconds = rng.choice([0, 0, 899.999999, 60, rng.randrange(900)])
    day_start = datetime.combine(rng.choice(days), datetime.min.time())
    return day_start + timedelta(minutes=15 * bucket_index, seconds=offset_seconds)


def _generate_events(
    rng: random.Random, count: int, days: list[date], **extra_choices: list
) -> list[dict]:
    choices = {
        "os": OS_VALUES,
        "gender": [0, 1, 1, None],
        "age": [1, 20, 20, -1, None],
        **extra_choices,
    }
    rows = []
    for _ in range(count):
        event_time = _random_timestamp(rng, days)
        new_user_id = 1000 * event_time.day + rng.randrange(25)
        row = {name: rng.choice(values) for name, values in choices.items()} | {
            "user_id": rng.choice([1, rng.choice(USERS), new_user_id]),
            "time": None if rng.random() < 0.03 else event_time,
            "arrived_at": min(
                event_time + rng.choice(DELAYS), datetime(2024, 1, 31, 23, 50)
            ),
        }
        rows += [row] * rng.choice([1, 1, 1, 2, 5])
    return rows


def _generate_feed_lines() -> list[str | None]:
    lines = [
        None,
        "",
        "\t" * 6,
        "\t".join(VALID_FEED_FIELDS[:6]),
        "\t".join([*VALID_FEED_FIELDS, ""]),
    ]
    for position in range(len(VALID_FEED_FIELDS)):
        before, after = VALID_FEED_FIELDS[:position], VALID_FEED_FIELDS[position + 1 :]
        lines += ["\t".join([*before, field, *after]) for field in EDGE_CASE_FIELDS]
    return lines


def _generate_message_lines() -> list[str | None]:
    valid_json = json.dumps(VALID_MESSAGE)
    lines = [
        None,
        "",
        " ",
        "null",
        "{}",
        "7",
        f"[{valid_json}]",
        valid_json[:-1],
        f" {valid_json}\n",
        valid_json,
        valid_json,
    ]
    lines += [
        valid_json + suffix
        for suffix in ("x", "}", "]", ",", f",{valid_json}", ',"a":1', valid_json)
    ]
    lines += [
        valid_json.replace('"receiver_id"', key)
        for key in ('"reciever_id"', '"Receiver_Id"')
    ]
    for value in EDGE_CASE_JSON_VALUES:
        lines.append(
            f'{valid_json[:-1]}, "receiver_id": null, "reciever_id": {value}}}'
        )
        for key in (*VALID_MESSAGE, "gender", "reciever_id", "unknown"):
            lines.append(f'{valid_json[:-1]}, "{key}": {value}}}')
            lines.append(f'{{"{key}": {value}, {valid_json[1:]}')
    return lines


def _make_export_rows(lines: list[str | None]) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": f"node_{line_id % 5}", "line": line}
        for line_id, line in enumerate(lines)
    ]


def _history(rng: random.Random) -> list[dict]:
    complete_slices = [("gender", "0"), ("os", ""), ("age", "20")]
    slices_by_day = {
        1: complete_slices,
        2: complete_slices * 2,
        5: complete_slices[:2] + [("Age", "20")],
        6: [*complete_slices, ("os", "ｉＯＳ "), ("os", "x" * 5000)],
        7: [*complete_slices, ("city", "Oslo")],
        25: complete_slices,
        30: [*complete_slices, ("os", "gone")],
    }
    return [
        {
            "event_date": date(2024, 1, day),
            "dimension": dimension,
            "dimension_value": value,
        }
        | {name: rng.randrange(2) if day == 2 else 2**31 - 1 for name in COUNTERS}
        for day, slices in slices_by_day.items()
        for dimension, value in slices
    ]


def _generate_job_runs(rng: random.Random) -> list[dict]:
    start_times = [
        _random_timestamp(rng, [*FEED_DAYS, date(2024, 1, 10), date(2024, 1, 25)])
        for _ in range(200)
    ]
    return [
        {
            "attempt_id": attempt_id,
            "job": rng.choice(["feed_alerts"] * 5 + ["app_report"]),
            "scheduled_at": start,
            "attempt": 1,
            "started_at": start,
            "outcome": rng.choice(["success"] * 5 + ["failed", None]),
            "chat": rng.choice([None, "", "on call"]),
        }
        for attempt_id, start in enumerate(start_times)
    ]


def _generate_tickets(rng: random.Random) -> list[dict]:
    tickets = []
    for ticket_id in range(25):
        start = _random_timestamp(rng, FEED_DAYS)
        duration_minutes = rng.choice([None, -5, 0, 1, 15, 30, 50])
        end = (
            None
            if duration_minutes is None
            else start + timedelta(minutes=duration_minutes)
        )
        tickets.append({"ticket_id": ticket_id, "started_at": start, "ended_at": end})
    return tickets


def _random_outbox_entry(rng: random.Random) -> dict:
    grace_cutoff = datetime(2024, 1, 31, 22, 30)
    return {
        "channel": rng.choice(["alerts", "Alerts", "", None]),
        "kind": rng.choice(["alert", None]),
        "report_ts": rng.choice(
            [grace_cutoff, grace_cutoff + timedelta.resolution, None]
        ),
        "subject": rng.choice(["views", None]),
        "text": rng.choice(["high", None]),
    }


def _random_receipt(rng: random.Random) -> dict:
    return _random_outbox_entry(rng) | {
        "delivered_at": datetime(2024, 1, 31, 22, rng.choice([29, 31])),
        "outcome": rng.choice(["delivered", "delivered", "failed", "Delivered", None]),
    }
