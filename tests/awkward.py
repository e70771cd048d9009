"""Generate a small synthetic extract full of edge cases.

Values are sampled from short lists so that ties, boundary values, nulls and duplicates are common.
The keys are skewed: one user id and one feed id each cover about a third of their table's rows.
"""

import random
from datetime import UTC, date, datetime, timedelta

NAMES = (
    *(
        "Ana",
        "Ana Maria Costa",
        " ana  maria costa ",
        "ANA MARIA COSTA",
        "Érico Sá",
        "érico sá",
    ),
    *(
        "Bia\tLuz",
        "Caio\u00a0Rei Sol",
        'Duda "D" E\u0301',
        "Eva \U0001f600x",
        "Gil E\u0301den",
    ),
    *("Ivo\x0bPaz\n", "", " \t", None),
)
EMAILS = ("", "sem email", None, "A@example.com", " a@example.com ", "a@example.com")
AMOUNTS = (
    0,
    -0.01,
    -250,
    0.01,
    10,
    10,
    10,
    25000,
    50000,
    50000.01,
    1000000,
    1000000.01,
    None,
)
STATUSES = (
    "active",
    "active",
    "paid",
    "defaulted",
    "ACTIVE",
    "active ",
    "",
    "cancelled",
    None,
)
RATES = (0, 1.5, 2.99, 3, 999.99, -0.5, None)
LABELS = ("Saúde", "Saúde", "SAÚDE", "Sau\u0301de", "Lazer", "Lazer ", "Ouro", "", None)
TIMESTAMPS = (
    *("2023-12-31 23:59:59.999999", "2024-03-10 02:30:00", "2024-07-01 00:00:00"),
    *("2024-10-01 05:00:00", "2024-11-03 05:30:00"),
)
OFFSETS = (
    *(timedelta(0), timedelta(0), timedelta(seconds=60), timedelta(minutes=10)),
    *(timedelta(minutes=20), timedelta(days=7), timedelta(days=30), timedelta(days=90)),
)
FEED_DATES = (
    *(
        "2025-01-05",
        " 2025-01-05T10:00:00Z  ",
        "2025-03-09 02:30:00",
        "2025-01-05 10:00:00.1",
    ),
    *("2025-01-05T23:59:59.999999999-03:00", "2025-01-05T00:00:00+18:00", "2024-02-29"),
    *(
        "2025-01-05T00:00:00+18:01",
        "2025-02-29",
        "2025-01-05T24:00:00",
        "2025-01-05 10:00:60",
    ),
    *(
        "2025-01-05t10:00:00z",
        "2025-01-05\n",
        "0000-01-01",
        "2025-02",
        "05/01/2025",
        "",
        None,
    ),
)
PRIOR_EXTRACT_CUTOFF = datetime(2024, 11, 3, 5, 30, tzinfo=UTC)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every extract table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime | None:
        timestamp = datetime.fromisoformat(choice(TIMESTAMPS)).replace(
            tzinfo=UTC
        ) + choice(OFFSETS)
        return choice([None, *[timestamp] * 8, timestamp + timedelta(microseconds=1)])

    def random_date() -> date | None:
        timestamp = random_timestamp()
        return timestamp and timestamp.date()

    def random_user_id() -> int | None:
        return choice([1, 1, 1, None, -1, *rng.choices(range(2, 30), k=4)])

    row_factories = {
        "users": lambda: (
            choice(NAMES),
            choice([choice(EMAILS), *[f"p{rng.randrange(60)}@example.com"] * 3]),
            random_timestamp(),
        ),
        "loans": lambda: (
            random_user_id(),
            choice(AMOUNTS),
            choice(STATUSES),
            choice(RATES),
            random_timestamp(),
        ),
        "investments": lambda: (
            random_user_id(),
            choice(LABELS),
            choice(AMOUNTS),
            random_date(),
        ),
        "card_transactions": lambda: (
            random_user_id(),
            choice(AMOUNTS),
            choice(LABELS),
            random_timestamp(),
        ),
    }
    tables = {}
    for (name, make_row), size in zip(
        row_factories.items(), (60, 300, 120, 900), strict=True
    ):
        rows = [(key, *make_row()) for key in (*range(size), -7, 2**40)]
        prior_rows = (choice([row, row, row, (row[0], *make_row())]) for row in rows)
        tables[name] = [row for row in rows if row[0] % 23 != 22]
        tables[f"{name}_prior"] = [
            r for r in prior_rows if _is_in_prior_extract(r[-1]) and rng.random() < 0.9
        ]

    def generate_feed(make_row) -> list[tuple]:
        messages = [
            (
                7_000_000_000 + 3 * i,
                choice(
                    [
                        5,
                        5,
                        5,
                        None,
                        *rng.choices([*range(280, 320), *range(880, 920)], k=5),
                    ]
                ),
                *make_row(),
                datetime(
                    2025, 1, choice([1, 2, 2, 3, 6, 7]), choice([0, 23]), tzinfo=UTC
                ),
            )
            for i in range(240)
        ]
        feed_rows = messages + rng.choices(messages, k=60)
        rng.shuffle(feed_rows)
        return feed_rows

    tables["loan_feed"] = generate_feed(row_factories["loans"])
    tables["card_feed"] = generate_feed(
        lambda: (random_user_id(), choice(AMOUNTS), choice(LABELS), choice(FEED_DATES))
    )
    tables["ingestion_metrics"] = [
        (
            choice([*row_factories, "Users"]),
            choice([0, 70, 100, 100, 129, 130, None]),
            1.0,
            None,
            random_timestamp(),
        )
        for _ in range(200)
    ]
    return tables


def _is_in_prior_extract(event_time) -> bool:
    return event_time is None or event_time <= (
        PRIOR_EXTRACT_CUTOFF
        if isinstance(event_time, datetime)
        else PRIOR_EXTRACT_CUTOFF.date()
    )
