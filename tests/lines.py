"""Build raw insert lines. All values, including passwords, are synthetic test data."""

from datetime import datetime

from tallyhouse.model import MODELS, Kind

LOAD_TIME = datetime(2025, 1, 6, 9)

_DEFAULT_LITERALS = {
    Kind.DATE: "2024-7-1",
    Kind.TIME: "09:00:00",
    Kind.DATETIME: "now",
    Kind.UUID: "00000000-0000-0000-0000-00000000000a",
    Kind.CHAR: "2024",
}
_DECLARED_TABLES = {
    table.name: (model, table) for model in MODELS for table in model.tables
}


def line(name: str, **overrides) -> dict:
    """Build an insert line from ``overrides``, with valid defaults for other required columns."""
    model, table = _DECLARED_TABLES[name]
    required = [field for field in table.supplied_fields if field.required]
    literals = {
        field.name: _DEFAULT_LITERALS.get(field.kind, "1") for field in required
    } | overrides
    return {
        "model_name": model.name,
        "table_name": name,
        "column_names": list(literals),
        "literals": [
            None if value is None else str(value) for value in literals.values()
        ],
    }


def with_line_ids(*lines: dict) -> list[dict]:
    return [{"line_id": line_id, **row} for line_id, row in enumerate(lines, start=1)]


APPROVED = {
    "employee_id": 1,
    "approve_by": "Kim",
    "employee_amount_reimbursement": "2.505",
}
EXPENSE_LINES = with_line_ids(
    line("report", **APPROVED, creation_date="now-3", report_id="ignored"),
    line("report", employee_id=2),
    line("employee", employee_id="01", cost_center="x"),
    line("employee", employee_id=" 1", cost_center=10),
    line("employee", employee_id="001", cost_center=20),
    line("employee", employee_id=2, last_name=None),
    line("report", **APPROVED),
    line("expense") | {"table_name": "expenses"},
    line("expense") | {"literals": []},
)

CAMP_LINES = with_line_ids(
    *[line("user", user_id=n, first_name="Sam", last_name=n) for n in (1, 2, 3, 4)],
    line("parent", parent_id=1, emergency_phone_number="555-0100"),
    *[line("student", student_id=n, primary_parent_id=1) for n in (2, 3)],
    line("staff", staff_id=4),
    *[line("class", class_id=n) for n in (1, 2)],
    line("schedule", schedule_id=1, class_id=1, staff_id=4),
    line("schedule", schedule_id=2, class_id=1, class_date="2024-7-2", is_active=0),
    line("student_schedule", student_id=2, schedule_id=1),
    *[line("payment_status", payment_status_id=n) for n in (1, 2)],
    line("map_student_payment", student_id=2, payment_status_id=2),
    line("release_type", release_type="Consent"),
    line("map_student_release", student_id=2),
    line("roles"),
    line("map_user_role", user_id=4, role_id=1),
    line("role_authorization"),
)
