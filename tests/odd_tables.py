"""Generate small input tables covering the edge cases their schemas allow.

All data is synthetic, including the names, passwords and malformed text. Values are sampled from
short lists so that ties, duplicates and boundary cases are common. Non-unique keys are skewed,
with one hot key accounting for about a third of the rows.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyhouse.model import MODELS, Field, Kind
from tallyhouse.model.expense import EMPLOYEE, EXPENSE

HOT_KEY = 7
FIRST_NAMES = ["Ana", "ANA", "Ana ", "Bo", "Éli", "éli", "", "𝒵oe", "ｚoe"]
LAST_NAMES = ["Ray", "ray  ", "Rey", "Rày", " Ray", "", "Ra"]
MEALS = ["Meal", "meal ", "MEAL", "Meals", " Meal"]
CATEGORIES = [*MEALS, "Café", "CAFÉ", "", " ", "x" * 21, "Meal\t"]
CURRENCIES = [
    "USD",
    "USD",
    "usd ",
    "EUR",
    "eur  ",
    " EUR",
    "INR",
    "SYP",
    "",
    "far too wide a name",
]
EXPORT_EDGE_CASES = ["", "NULL", r"\N", 'a "b", c', "two\r\nlines", "\\"]
PURPOSES = ["Trip", "trip ", *EXPORT_EDGE_CASES, "é" * 25, "y" * 26]
AMOUNTS = [
    "0",
    "0.25",
    "-0.25",
    "10",
    "10",
    "11.60",
    "50",
    "-70.10",
    "999999999999999999.99",
]
CAMP_YEARS = ["2023", "2024", "2024 ", " 2024", "2024\n", "24  ", "Y", "y"]
INVALID_ASSIGNMENTS = [[], [None], ["COST_CENTER", "employee_id"]]
TIMESTAMPS = [
    datetime(2022, 12, 30, 23),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 4, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 6, 30),
    datetime(2024, 9, 30),
    datetime(2024, 12, 1),
    datetime(2025, 1, 6, 9),
]
VALID_LITERALS = {
    Kind.INT: ["0", "-1", " 003 ", "2147483647"],
    Kind.BIT: ["1", "1", "1", "0", " -00", "9" * 40],
    Kind.MONEY: ["5", "-0.005", " 12.344999 ", "0007.5", "999999999999999999.994"],
    Kind.DATE: ["2024-2-29", " 2024-02-29 ", "1753-01-01", "9999-12-31"],
    Kind.TIME: ["00:00:00", " 09:30:00", "23:59:59"],
    Kind.DATETIME: [
        "2024-3-10 02:30:00",
        "2024-01-01",
        "2023-12-31 23:59:59 ",
        "1753-1-1",
    ],
    Kind.UUID: [
        "0a1b2c3d-0000-0000-0000-00000000000f",
        " 0A1B2C3D-0000-0000-0000-00000000000F ",
    ],
    Kind.TEXT: ["a", "A ", "", "b", "é" * 10 + " " * 300],
    Kind.CHAR: ["2024", "24", "24  ", "2024   "],
}
INVALID_LITERALS = [
    *(
        None,
        None,
        "",
        " ",
        "1\n",
        "\t1",
        "+1",
        "1e3",
        "1,000",
        "1.",
        ".5",
        "٣",
        "256",
        "true",
    ),
    *(
        "2147483648",
        "9223372036854775808",
        "999999999999999999.995",
        "z" * 300,
        "24:00:00",
    ),
    *(
        "9:30:00",
        "2023-02-29",
        "1752-12-31",
        "2024-01-01T00:00:00",
        "2024-01-01 junk",
        "NOW",
    ),
    *("now", "now-0", " now-0365 ", "now-12345", "now+1"),
]


class RandomDataGenerator(Random):
    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def flag(self, probability=0.75) -> bool:
        return self.random() < probability

    def ids(self, count: int) -> list[int]:
        return [-3, 0, *range(1, count - 3), 123456, 2**40]

    def key(self, ids: list[int]) -> int:
        """Sample an ID, skewed towards the hot key and occasionally returning an orphan key."""
        return self.choices(
            [HOT_KEY, self.choice(ids), self.choice([900, 901])], [5, 10, 1]
        )[0]

    def amount(self) -> Decimal:
        return Decimal(self.choice(AMOUNTS))

    def instant(self) -> datetime:
        days = self.choice([0, 0, 0, 3, -7, -8, -30, -90, -365])
        return self.choice(TIMESTAMPS) + timedelta(
            days, microseconds=self.choice([0, 0, 1, -1])
        )

    def day(self) -> date:
        start = self.choice([date(2023, 2, 26), date(2024, 2, 27), date(2024, 12, 29)])
        return start + timedelta(self.randrange(5))

    def audit(self) -> dict:
        return {"created_date": self.instant(), "updated_date": self.instant()}

    def name(self) -> dict:
        return {
            "first_name": self.choice(FIRST_NAMES),
            "last_name": self.choice(LAST_NAMES),
        }

    def literal(self, field: Field, invalid_probability: float) -> str | None:
        if self.random() < invalid_probability:
            return self.choice(INVALID_LITERALS)
        if field.name.endswith("_id"):
            return self.choice(["{}", " 00{} "]).format(
                self.choice([HOT_KEY, *range(12)])
            )
        return self.choice(VALID_LITERALS[field.kind])


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    return {
        **_generate_expense_tables(rng),
        **_generate_camp_tables(rng),
        "load_rows": _generate_load_rows(rng),
    }


def _generate_expense_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    employee_ids = rng.ids(60)
    expense_ids = rng.ids(300)

    def make_employee_values() -> dict:
        return {
            **rng.name(),
            "email_address": rng.choice(
                ["a@x.example", "A@x.example ", "", f"{rng.random()}"]
            ),
            "is_active_flag": rng.flag(0.5),
            "cost_center": rng.choice([-1, 0, 1, 1, 2]),
            "employee_given_budget": rng.amount(),
            "manager_id": rng.maybe(rng.key(employee_ids), 0.95),
        }

    def make_expense(expense_id: int) -> dict:
        return {
            "expense_id": expense_id,
            "is_deleted_flag": rng.maybe(rng.flag(0.2)),
            "expense_category": rng.choice(CATEGORIES),
            "attendees_count": rng.choice([0, 1, 255, 256, -(2**31)]),
            "expense_amount": rng.amount(),
            "expense_currency": rng.choice(CURRENCIES),
            "receipt_attach": rng.flag(),
            "transaction_date": rng.instant(),
        }

    def make_expense_exception() -> dict:
        return {
            "exception_code": rng.choice(["1", "1 ", "A", "a", "", "é", "𝒵", "ｚ"]),
            "exception_message": rng.choice(["No receipt", "m" * 101]),
            "severity_level": rng.choice(["0", "High", "high "]),
            "expense_id": rng.maybe(rng.key(expense_ids)),
        }

    def make_report(report_id: int) -> dict:
        return {
            "report_id": report_id,
            "report_name": rng.choice(PURPOSES),
            "report_purpose": rng.choice(PURPOSES),
            "employee_id": rng.maybe(rng.key(employee_ids)),
            "creation_date": rng.instant(),
            "paid_date": rng.maybe(rng.instant(), 0.5),
            "approve_date": rng.maybe(rng.instant(), 0.7),
            "exception_count": rng.maybe(rng.choice([0, 1, -1])),
            "is_receipt_attach": rng.maybe(rng.flag()),
            "is_receipt_required": rng.flag(),
            "approve_by": rng.maybe(" ".join(rng.name().values())[rng.flag(0.1) :]),
            "employee_amount_reimbursement": rng.maybe(rng.amount()),
            "expense_id": rng.maybe(rng.key(expense_ids)),
        }

    def make_change(change_id: int) -> dict:
        change_kind = rng.choice(
            ["insert", "update", "update", "update", "delete"] * 4 + ["Update"]
        )
        columns = [field.name for field in EMPLOYEE.value_fields]
        probabilities = dict.fromkeys(
            columns, 0.97 if change_kind == "insert" else 0.5
        ) | {"manager_id": 0.5}
        if change_kind == "update":
            probabilities["employee_given_budget"] = 0.05
        assigned_columns = [
            column for column in columns if rng.flag(probabilities[column])
        ]
        new_values = {
            column: rng.maybe(value, 0.98)
            for column, value in make_employee_values().items()
        }
        if rng.flag(0.1):
            new_values["email_address"] = rng.choice(["e" * 30 + "  ", "e" * 31])
        return {
            "change_id": change_id,
            "statement_id": rng.randrange(250),
            "issued_at": rng.instant(),
            "change_kind": change_kind,
            "employee_id": rng.maybe(rng.key(employee_ids)),
            "assigned_columns": assigned_columns + rng.choice(INVALID_ASSIGNMENTS),
            **new_values,
        }

    def make_feed_record(feed_id: int) -> dict:
        return {
            "feed_id": feed_id,
            "batch_id": rng.randrange(120),
            "batch_rows": rng.maybe(rng.randrange(4), 0.5),
            "sent_at": rng.instant(),
            "expense_id": rng.maybe(rng.key(expense_ids), 0.6),
            **{field.name: rng.literal(field, 0.05) for field in EXPENSE.value_fields},
        }

    duplicate_values = {
        "expense_category": "Meal",
        "expense_currency": "USD",
        "expense_amount": 10,
    }
    feed = [make_feed_record(feed_id) for feed_id in rng.ids(300)]
    return {
        "employees": [
            {"employee_id": employee_id, **make_employee_values()}
            for employee_id in employee_ids
        ],
        "expenses": [
            make_expense(expense_id) | rng.choice([{}, {}, duplicate_values])
            for expense_id in expense_ids
        ],
        "expense_exceptions": [make_expense_exception() for _ in range(150)],
        "expense_reports": [make_report(report_id) for report_id in rng.ids(700)],
        "employee_changes": [make_change(change_id) for change_id in rng.ids(400)],
        "expense_feed": feed + rng.choices(feed, k=40) + [feed[HOT_KEY]] * 150,
    }


def _generate_camp_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    user_ids, schedule_ids = rng.ids(80), rng.ids(150)
    times = [-(2**31), 0, 30600, 32400, 32401, 36000, 43200, 86399, 90000, 2**31 - 1]

    def make_user(user_id: int) -> dict:
        return {
            "user_id": user_id,
            "uid": rng.choice(["ab", "AB", str(user_id)]),
            **rng.name(),
            "is_active": rng.flag(),
            "role_ids": rng.maybe(
                rng.choices([1, 2, 2, 3, 4, 5, 9, None], k=rng.randrange(3))
            ),
            "date_of_birth": rng.maybe(rng.choice([date(2012, 2, 29), rng.day()]), 0.6),
            "primary_parent_id": rng.maybe(rng.key(user_ids), 0.7),
            "secondary_parent_id": rng.maybe(rng.key(user_ids), 0.4),
            "emergency_phone_number": rng.maybe(
                rng.choice([" (555) 01٣00 ", "", "none"]), 0.6
            ),
            "start_date": rng.maybe(rng.day()),
            "end_date": rng.maybe(rng.day(), 0.3),
            **rng.audit(),
        }

    def make_session(schedule_id: int) -> dict:
        start, end = sorted(rng.choices(times, k=2), reverse=rng.flag(0.1))
        return {
            "schedule_id": schedule_id,
            "class_id": rng.maybe(rng.randrange(2), 0.6),
            "room_id": rng.maybe(rng.randrange(2)),
            "staff_id": rng.maybe(rng.key(user_ids)),
            "class_date": rng.day(),
            "start_time": start,
            "end_time": end,
            "is_active": schedule_id == HOT_KEY or rng.flag(),
            **rng.audit(),
        }

    def make_enrolment() -> dict:
        return {"student_id": rng.key(user_ids), "schedule_id": rng.key(schedule_ids)}

    def make_payment() -> dict:
        return {
            "student_id": rng.key(user_ids),
            "payment_status_id": rng.choice([0, 1, 2, 2, 3]),
            "payment_date": rng.maybe(rng.day()),
            "payment_due_date": rng.day(),
            "camp_year": rng.choice(CAMP_YEARS),
            **rng.audit(),
        }

    def make_consent() -> dict:
        start = rng.day()
        boundary_end_dates = [start + timedelta(days) for days in (-1, 0, 0, 1)]
        return {
            "student_id": rng.key(user_ids[:20]),
            "consent_kind": rng.choice(["permission", "release"] * 4 + ["Release"]),
            "type_id": rng.randrange(1, 5),
            "start_date": start,
            "end_date": rng.choice([None, date.max, *boundary_end_dates]),
            **rng.audit(),
        }

    def generate_with_duplicates(make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 10)

    return {
        "camp_users": [make_user(user_id) for user_id in user_ids],
        "camp_schedule": [make_session(schedule_id) for schedule_id in schedule_ids],
        "student_schedule": generate_with_duplicates(make_enrolment, 700),
        "student_payments": generate_with_duplicates(make_payment, 250),
        "student_consents": generate_with_duplicates(make_consent, 300),
    }


def _generate_load_rows(rng: RandomDataGenerator) -> list[dict]:
    rows = []
    for model in MODELS:
        for table in model.tables * 30:
            fields = [
                field
                for field in table.fields
                if rng.flag(0.99 if field.required else 0.8)
            ]
            rng.shuffle(fields)
            column_names = [field.name for field in fields]
            literals = [rng.literal(field, 0.03) for field in fields]
            if rng.flag(0.05):
                column_names += rng.choice(
                    [[], [None], ["no_such_column"], column_names[:1]]
                )
                literals.append("1")
            rows.append(
                {
                    "model_name": rng.choices(
                        [model.name, "camp", "other"], [50, 1, 1]
                    )[0],
                    "table_name": table.name if rng.flag(0.98) else table.name.upper(),
                    "column_names": column_names,
                    "literals": literals,
                }
            )
    rows += [rng.choice(rows)] * 300
    rng.shuffle(rows)
    return [
        {"line_id": line_id, **row} for line_id, row in zip(rng.ids(len(rows)), rows)
    ]
