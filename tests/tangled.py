"""Generate small synthetic source tables with a high rate of edge cases.

Low-cardinality users, cards and timestamps make ties and boundary intervals frequent. Nullable columns are often
null, rows are duplicated or arrive late, and one user with one card (a hot key) has about a third of all events.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_sources

_FIRST_DAY = datetime(2022, 11, 1)
_DAY_NUMBERS = [
    0,
    1,
    2,
    29,
    30,
    31,
    59,
    60,
    61,
    90,
    131,
    132,
    161,
    240,
    365,
    366,
    395,
    396,
    397,
    425,
    426,
    427,
]
_SECONDS = [
    0,
    0,
    120,
    1800,
    3599.999999,
    3600,
    3600.000001,
    3660,
    5400,
    9000,
    9000,
    86399.999999,
]
_BRANDS = ["BRAND_A1", "BRAND_A2", "brand_a1", "BRAND_Ð", " ", ""]
_PLANS = [
    ("Beans", "Cafe"),
    ("Beans", "Grocer"),
    ("Miles", None),
    ('Él, "Bar"', "Bar"),
    ("Plan 5", "Lab"),
]
_STATUSES = [
    (10, "Pending"),
    (20, "Success"),
    (30, "Active"),
    (710, "Error"),
    (820, "Error"),
    (900, None),
]


def write_random_sources(output_dir: Path, seed: int, num_users: int = 40) -> str:
    """Write random data for all source tables. The output is deterministic for a given seed."""
    generator = _RowGenerator(seed, num_users)
    return write_sources(
        output_dir,
        fact_user=generator.events(9 * num_users, generator.account_event),
        fact_loyalty_card_add=generator.events(14 * num_users, generator.card_add),
        fact_loyalty_card_removed=generator.events(4 * num_users, generator.card_event),
        fact_loyalty_card_status_change=generator.events(
            12 * num_users, generator.status_change
        ),
        fact_transaction=generator.with_corrections(
            generator.events(10 * num_users, generator.transaction)
        ),
        fact_voucher=generator.with_repeats(
            [generator.voucher() for _ in range(6 * num_users)]
        ),
        fact_api_response_time=generator.with_repeats(
            [generator.api_call(api_id) for api_id in range(10 * num_users)]
        ),
        dim_loyalty_card=[
            generator.card(card_id)
            for card_id in range(2 * num_users + 2)
            if card_id % 13 != 12
        ],
        dim_loyalty_card_active_scd=generator.with_repeats(
            [generator.ownership() for _ in range(5 * num_users)]
        ),
        dim_user=[
            generator.account(user_id)
            for user_id in range(num_users)
            if user_id % 11 != 10
        ],
        dim_date=[
            _make_calendar_row(day_offset)
            for day_offset in range(1, 440)
            if day_offset != 60
        ],
        status_lookup=[generator.status(*status) for status in _STATUSES],
        orders=[
            {"o_orderkey": order_key, "o_totalprice": generator.price()}
            for order_key in range(60)
        ],
        lineitem=[generator.sale_line() for _ in range(90)],
        part=[
            {"p_partkey": part_key, "p_retailprice": generator.price()}
            for part_key in range(12)
        ],
    )


def _make_calendar_row(day_offset: int) -> dict:
    calendar_date = _FIRST_DAY.date() + timedelta(days=day_offset)
    return {
        "date": calendar_date,
        "financial_year": calendar_date.year
        - (calendar_date < date(calendar_date.year, 4, 1)),
        "financial_quarter": (calendar_date.month - 4) % 12 // 3 + 1,
    }


class _RowGenerator:
    def __init__(self, seed: int, num_users: int):
        self.random = random.Random(seed)
        self.users = num_users

    def pick(self, *values):
        return self.random.choice(values)

    def maybe(self, *values):
        return None if self.random.random() < 0.08 else self.pick(*values)

    def user(self) -> int:
        return 0 if self.random.random() < 0.3 else self.random.randrange(self.users)

    def card_of(self, user_id: int) -> int:
        return (
            0
            if user_id == 0
            else 2 * user_id + self.pick(0, 0, 0, 1, 1, 2 * (user_id % 7 < 5))
        )

    def moment(self, user_id: int = 0) -> datetime:
        user_rng = random.Random(user_id)
        days = user_rng.sample(_DAY_NUMBERS, 6) if user_id % 2 else _DAY_NUMBERS
        seconds = user_rng.sample(_SECONDS, 2) if user_id % 3 else _SECONDS
        return _FIRST_DAY + timedelta(
            days=self.pick(*days), seconds=self.pick(*seconds)
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = [row for row in rows for _ in range(self.pick(*[1] * 10, 2, 3))]
        self.random.shuffle(rows)
        return rows

    def with_corrections(self, rows: list[dict]) -> list[dict]:
        corrections_by_id = {
            row["event_id"]: row for row in self.random.sample(rows, len(rows) // 8)
        }
        for event_id, row in corrections_by_id.items():
            update_time = row["updated_date_time"] + timedelta(
                days=self.pick(1, 100, 400)
            )
            correction = {
                **row,
                **self.transaction(self.user()),
                "updated_date_time": update_time,
            }
            corrections_by_id[event_id] = {
                **correction,
                "event_date_time": self.pick(row["event_date_time"], self.moment()),
            }
        return rows + self.with_repeats(list(corrections_by_id.values()))

    def events(self, count: int, make_payload) -> list[dict]:
        rows = []
        for event_id in self.random.sample(range(2 * count), count):
            user_id = self.user()
            event_time = self.moment(user_id)
            load_time = event_time + timedelta(
                hours=self.pick(1, 1, 1, 24, -0.5001, 24.001, 2000, 9000)
            )
            timestamps = {
                "event_date_time": event_time,
                "inserted_date_time": load_time,
                "updated_date_time": load_time,
            }
            rows.append({"event_id": event_id, **timestamps, **make_payload(user_id)})
        return self.with_repeats(rows)

    def card_event(self, user_id: int) -> dict:
        card_id = self.card_of(user_id)
        return {
            "user_id": self.maybe(user_id),
            "external_user_ref": self.maybe(
                "" if user_id % 9 == 8 else f"person-{user_id - (user_id % 5 == 4)}"
            ),
            "channel": self.maybe(*["BANK_A"] * 5, "APP_B", "bank_a"),
            "brand": (
                self.maybe(*_BRANDS)
                if user_id % 4 == 3
                else self.maybe(_BRANDS[user_id % 6])
            ),
            "loyalty_card_id": self.maybe(card_id),
            "loyalty_plan": self.maybe(card_id % 5),
            "loyalty_plan_id": self.maybe(card_id % 5),
            "loyalty_plan_name": self.maybe(
                *[_PLANS[card_id % 5][0]] * 6, "BEANS ", ""
            ),
        }

    def account_event(self, user_id: int) -> dict:
        event_type = self.maybe(
            "CREATED", "CREATED", "DELETED", "REFRESH", "REFRESH", "REFRESH"
        )
        remapped_user_id = user_id + (user_id % 17 == 16)
        return {
            **self.card_event(user_id),
            "user_id": remapped_user_id,
            "event_type": None if user_id == 14 else event_type,
        }

    def card_add(self, user_id: int) -> dict:
        return {
            **self.card_event(user_id),
            "auth_type": self.maybe(
                "JOIN", "JOIN", "REGISTER", "AUTH", "ADD AUTH", "ADD"
            ),
            "event_type": self.pick(*["REQUEST", "FAILED", "SUCCESS"] * 5, "CANCELLED"),
        }

    def status_change(self, user_id: int) -> dict:
        code = self.maybe(*(code for code, _ in _STATUSES), 710, 999)
        return {
            **self.card_event(user_id),
            "origin": self.maybe("app", "back office"),
            "from_status_id": self.pick(None, 10, 710),
            "to_status_id": code,
            "to_status": self.maybe(f"status\n{code}"),
        }

    def transaction(self, user_id: int) -> dict:
        return {
            **self.card_event(user_id),
            "provider_slug": self.maybe(
                "beans", "beans", "miles", "Beans", "ünder", ""
            ),
            "spend_amount": self.maybe(
                *map(Decimal, ["4.50", "4.50", "4.50", "12.99", "0.00", "-3.25"])
            ),
            "spend_currency": self.maybe(*["GBP"] * 8, "EUR", "gbp"),
            "loyalty_id": self.maybe(f"member-{user_id}", f"member-{user_id}", ""),
            "merchant_id": self.maybe(1, 1, 2),
            "payment_account_id": self.maybe(
                user_id, user_id, user_id + (user_id % 10 < 6)
            ),
            "settlement_key": self.pick(None, "", "k𝄞"),
        }

    def voucher(self) -> dict:
        user_id = self.user()
        return {
            "created": _FIRST_DAY,
            "loyalty_card_id": self.card_of(user_id),
            "state": self.maybe("ISSUED", "REDEEMED", "CANCELLED"),
            "earn_type": self.maybe("stamps", "accumulator"),
            "voucher_code": self.maybe(*(f"V{i}" for i in range(25))),
            "redemption_tracked": self.maybe(True, True, False),
            "date_issued": self.maybe(self.moment(user_id)),
            "date_redeemed": self.pick(
                None, self.moment(user_id), self.moment(user_id)
            ),
            "expiry_date": self.maybe(self.moment()),
            "time_to_redemption": self.maybe(3, 40),
            "days_left_on_vouchers": self.maybe(0, 9),
            "days_valid_for": self.maybe(30, 60),
        }

    def ownership(self) -> dict:
        user_id = self.user()
        return {
            "loyalty_card_id": self.card_of(user_id),
            "user_id": self.maybe(user_id or self.pick(0, 0, 1, 2, 3)),
            "channel": self.maybe("BANK_A", "APP_B"),
            "removed": self.maybe(True, False),
            "valid_from": self.moment(user_id),
            "valid_to": self.maybe(
                self.moment(user_id),
                self.moment(user_id),
                self.moment(),
                datetime(9999, 12, 31),
            ),
        }

    def api_call(self, api_id: int) -> dict:
        minutes = self.pick(0, 0, 14, 15, 59.9999) + 60 * self.random.randrange(12)
        return {
            "api_id": api_id,
            "date_time": self.pick(datetime(2023, 3, 11, 20), datetime(2024, 1, 1, 20))
            + timedelta(minutes=minutes),
            "method": self.maybe("GET", "POST"),
            "path": self.maybe(
                "/cards/12/34",
                "/cards/7?next=/9",
                "/v2/cards/1a",
                "12/",
                "/cards/٣",
                "/5\n",
                "",
                "?",
            ),
            "channel": self.maybe("API_A", "API_A", "API_B", "api_a"),
            "response_time": self.maybe(20, 35, 1000, 1001, 4000, 30000),
        }

    def card(self, card_id: int) -> dict:
        plan_name, company = _PLANS[card_id % 5]
        return {
            "loyalty_card_id": card_id,
            "created": self.maybe(self.moment()),
            "loyalty_plan_id": self.maybe(card_id % 5) if card_id else 0,
            "loyalty_plan_name": self.maybe(plan_name) if card_id else plan_name,
            "loyalty_plan_company": company,
        }

    def account(self, user_id: int) -> dict:
        return {
            "user_id": user_id,
            "date_joined": self.maybe(self.moment()),
            "last_login": self.maybe(self.moment()),
            "is_active": self.maybe(True, False),
            "marketing_code_id": self.pick(None, 1, 2),
            "is_staff": self.maybe(user_id % 19 == 5),
            "is_tester": self.maybe(user_id % 23 == 9),
            "is_superuser": self.maybe(user_id == 7),
            "salt": self.maybe(f"made-up-salt-{user_id}"),
        }

    def status(self, code: int, status_type: str | None) -> dict:
        return {
            "code": code,
            "status_type": status_type,
            "status_group": self.pick("User", "System", None),
        }

    def price(self) -> float | None:
        return self.maybe(
            *[1.0, 2.0, 4.0] * 4, 0.125, 2.675, float("nan"), float("inf"), -1e12
        )

    def sale_line(self) -> dict:
        order_key = self.random.randrange(70)
        part_key = self.random.randrange(14)
        return {
            "l_orderkey": order_key,
            "l_partkey": self.maybe(part_key),
            "l_quantity": self.price(),
        }
