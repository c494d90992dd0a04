"""Summer camp data model: people, roles, locations, schedules, fees and consents."""

from tallyhouse.model.spec import Field, Kind, Model, Table

# Ids used in the roles, payment_status and release_type lookup tables.
ADMINISTRATOR = 1
INSTRUCTOR = 2
WORK_CREW = 3
PARENT = 4
STUDENT = 5
PAID, NOT_PAID = 1, 2
CONSENT = 1
CONSENT_WITH_EXCEPTIONS = 2
NO_CONSENT = 3

_ACTIVE = Field("is_active", Kind.BIT)
_CREATED = Field("created_date", Kind.DATETIME)
_AUDIT_FIELDS = (_CREATED, Field("updated_date", Kind.DATETIME))
_STUDENT_FK = Field("student_id", Kind.ID, parent="student")

_PEOPLE = (
    Table(
        "user",
        (
            Field("user_id", Kind.ID),
            Field("pwd", Kind.TEXT, 30),
            Field("uid", Kind.UUID),
            Field("first_name", Kind.TEXT, 40),
            Field("last_name", Kind.TEXT, 40),
            _ACTIVE,
            *_AUDIT_FIELDS,
        ),
        key=("user_id",),
        protected=("uid",),
        delete_refusal="Users are never deleted; clear their is_active flag instead",
        erasable=True,
    ),
    Table(
        "parent",
        (
            Field("parent_id", Kind.ID, parent="user"),
            Field("emergency_phone_number", Kind.TEXT, 40),
            *_AUDIT_FIELDS,
        ),
        key=("parent_id",),
    ),
    Table(
        "student",
        (
            Field("student_id", Kind.ID, parent="user"),
            Field("date_of_birth", Kind.DATE),
            Field("primary_parent_id", Kind.ID, parent="parent"),
            Field("secondary_parent_id", Kind.ID, required=False, parent="parent"),
            *_AUDIT_FIELDS,
        ),
        key=("student_id",),
    ),
    Table(
        "staff",
        (
            Field("staff_id", Kind.ID, parent="user"),
            Field("phone", Kind.TEXT, 40),
            Field("start_date", Kind.DATE),
            Field("end_date", Kind.DATE, required=False),
            *_AUDIT_FIELDS,
        ),
        key=("staff_id",),
    ),
)

_ROLES = (
    Table(
        "roles",
        (
            Field("role_id", Kind.INT),
            Field("role_name", Kind.TEXT, 40),
            _ACTIVE,
            *_AUDIT_FIELDS,
        ),
        key=("role_id",),
    ),
    Table(
        "map_user_role",
        (
            Field("user_id", Kind.ID, required=False, parent="user"),
            Field("role_id", Kind.INT, required=False, parent="roles"),
            _CREATED,
        ),
    ),
    Table(
        "role_authorization",
        (
            Field("role_id", Kind.INT, parent="roles"),
            Field("object_name", Kind.TEXT, 255),
            _ACTIVE,
            *_AUDIT_FIELDS,
        ),
        key=("role_id", "object_name"),
    ),
)

_PLACES = (
    Table(
        "building",
        (
            Field("building_id", Kind.ID),
            Field("building_name", Kind.TEXT, 40),
            Field("latitude", Kind.TEXT, 40),
            Field("longitude", Kind.TEXT, 40),
            _ACTIVE,
            *_AUDIT_FIELDS,
        ),
        key=("building_id",),
    ),
    Table(
        "room",
        (
            Field("room_id", Kind.ID),
            Field("room_name", Kind.TEXT, 40),
            Field("phone", Kind.TEXT, 40, required=False),
            Field("building_id", Kind.ID, required=False, parent="building"),
            _ACTIVE,
            *_AUDIT_FIELDS,
        ),
        key=("room_id",),
    ),
)

_TIMETABLE = (
    Table(
        "class",
        (
            Field("class_id", Kind.ID),
            Field("class_name", Kind.TEXT, 40),
            _ACTIVE,
            *_AUDIT_FIELDS,
        ),
        key=("class_id",),
    ),
    Table(
        "schedule",
        (
            Field("schedule_id", Kind.ID),
            Field("class_id", Kind.ID, required=False, parent="class"),
            Field("room_id", Kind.ID, required=False, parent="room"),
            Field("staff_id", Kind.ID, required=False, parent="staff"),
            Field("class_date", Kind.DATE),
            Field("start_time", Kind.TIME),
            Field("end_time", Kind.TIME),
            _ACTIVE,
            *_AUDIT_FIELDS,
        ),
        key=("schedule_id",),
        unique=("class_id", "class_date", "start_time"),
    ),
    Table(
        "student_schedule",
        (_STUDENT_FK, Field("schedule_id", Kind.ID, parent="schedule")),
        key=("student_id", "schedule_id"),
    ),
    Table(
        "notifications",
        (
            Field("notification_id", Kind.ID),
            Field("schedule_id", Kind.ID, parent="schedule"),
            Field("notify_status", Kind.BIT),
            _CREATED,
        ),
        key=("notification_id",),
        identity=True,
    ),
)

_FEES = (
    Table(
        "payment_status",
        (
            Field("payment_status_id", Kind.TINYINT),
            Field("payment_status", Kind.TEXT, 40),
            _ACTIVE,
            *_AUDIT_FIELDS,
        ),
        key=("payment_status_id",),
    ),
    Table(
        "map_student_payment",
        (
            _STUDENT_FK,
            Field("payment_status_id", Kind.TINYINT, parent="payment_status"),
            Field("payment_date", Kind.DATE, required=False),
            Field("payment_due_date", Kind.DATE),
            Field("camp_year", Kind.CHAR, 4),
            *_AUDIT_FIELDS,
        ),
        key=("student_id", "payment_status_id", "camp_year"),
    ),
)


def _consent_tables(consent: str) -> tuple[Table, Table]:
    """Build a consent's type lookup table and its table of per-student validity periods."""
    type_table = Table(
        f"{consent}_type",
        (
            Field(f"{consent}_type_id", Kind.INT),
            Field(f"{consent}_type", Kind.TEXT, 40),
            Field(f"{consent}_type_desc", Kind.TEXT, 255),
            _ACTIVE,
            *_AUDIT_FIELDS,
        ),
        key=(f"{consent}_type_id",),
    )
    period_table = Table(
        f"map_student_{consent}",
        (
            _STUDENT_FK,
            Field(f"{consent}_type_id", Kind.INT, parent=type_table.name),
            Field(f"{consent}_start_date", Kind.DATE),
            Field(f"{consent}_end_date", Kind.DATE, required=False),
            *_AUDIT_FIELDS,
        ),
        key=("student_id", f"{consent}_type_id", f"{consent}_start_date"),
    )
    return type_table, period_table


CAMP_MODEL = Model(
    "camp",
    (
        *_PEOPLE,
        *_ROLES,
        *_PLACES,
        *_TIMETABLE,
        *_FEES,
        *_consent_tables("permission"),
        *_consent_tables("release"),
    ),
)
