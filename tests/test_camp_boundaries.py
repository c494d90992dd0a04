"""Boundary tests for camp jobs on small synthetic datasets with hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from tallyhouse.camp import attendance, consents, fees, people, timetable, transfers
from tests.lines import line, with_line_ids
from tests.support import assert_rows, plan_metrics, make_tables, write_tables

MONDAY = date(2024, 7, 1)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def user(user_id, **fields):
    names = {"first_name": "Sam", "last_name": f"No{user_id}"}
    return {"user_id": user_id, "is_active": True, **names, **fields}


def student(user_id, primary_parent=None, secondary_parent=None, **fields):
    parents = {
        "primary_parent_id": primary_parent,
        "secondary_parent_id": secondary_parent,
    }
    return user(user_id, date_of_birth=date(2012, 2, 29), **parents, **fields)


def session(schedule_id, start=0, end=10, on=MONDAY, **fields):
    times = {"class_date": on, "start_time": start, "end_time": end}
    return {"schedule_id": schedule_id, "is_active": True, **times, **fields}


def enrolled(student_id, sessions):
    return [
        {"student_id": student_id, "schedule_id": row["schedule_id"]}
        for row in sessions
    ]


def consent(kind, type_id, start_day, end_day):
    period = {
        "start_date": day(start_day),
        "end_date": None if end_day is None else day(end_day),
    }
    return {"student_id": 1, "consent_kind": kind, "type_id": type_id, **period}


def test_adjacent_and_zero_length_sessions_do_not_overlap(spark):
    intervals = [(0, 3600), (3600, 7200), (7199, 9000), (100, 100), (200, 50)]
    sessions = [
        session(n, *interval, room_id=5, staff_id=6)
        for n, interval in enumerate(intervals)
    ]
    sessions.append(session(9, on=day(7), staff_id=6))
    tables = make_tables(
        spark, camp_schedule=sessions, student_schedule=enrolled(1, sessions) * 2
    )
    assert_rows(
        timetable.booking_conflicts(spark, tables),
        [("room", 5, 1, 2, MONDAY, 1), ("staff", 6, 1, 2, MONDAY, 1)],
    )
    assert_rows(timetable.student_clashes(spark, tables), [(1, 1, 2, MONDAY, 1)])
    assert_rows(
        timetable.room_utilization(spark, tables), [(5, MONDAY, 3, 9001, 9000, 1)]
    )
    assert_rows(
        timetable.staff_workload(spark, tables),
        [(6, MONDAY, 3, 9001, 9000, 1), (6, day(7), 1, 10, 10, 1)],
    )


@pytest.mark.parametrize(
    ("job", "shared"),
    [
        (timetable.booking_conflicts, [("room", 5), ("staff", 5)]),
        (timetable.student_clashes, [(1,)]),
    ],
)
def test_overlap_detection_uses_sort_merge_join_even_for_small_files(
    spark, tmp_path, job, shared
):
    sessions = [session(n, 0, 86_400, room_id=n, staff_id=n) for n in range(50)]
    sessions.append(session(50, 3000, 9000, room_id=5, staff_id=5))
    enrolments = enrolled(1, [sessions[5], sessions[50]])
    source_dir = write_tables(
        tmp_path, camp_schedule=sessions, student_schedule=enrolments
    )
    overlaps_df = job(spark, source_dir)
    assert plan_metrics(overlaps_df, "SortMergeJoinExec", "numOutputRows") == [
        len(shared)
    ]
    assert_rows(overlaps_df, [(*key, 5, 50, MONDAY, 6000) for key in shared])


def test_employment_date_range_is_inclusive(spark):
    tables = make_tables(
        spark,
        camp_users=[user(1, role_ids=[None, 2], start_date=day(1), end_date=day(2))],
        camp_schedule=[session(n, on=day(n), staff_id=1) for n in range(4)]
        + [session(4)],
    )
    gaps_df = timetable.staffing_gaps(spark, tables).select("schedule_id", "problem")
    assert_rows(gaps_df, [(0, "not_employed"), (3, "not_employed"), (4, "unassigned")])


def test_roster_treats_leap_day_birthday_as_march_first_and_breaks_name_ties_by_id(
    spark,
):
    sessions = [session(1, on=date(2023, 2, 28)), session(2, on=date(2023, 3, 1))]
    tables = make_tables(
        spark,
        camp_users=[student(1, last_name="lee "), student(2, last_name="Lee")],
        camp_schedule=sessions,
        student_schedule=enrolled(2, sessions) * 2 + enrolled(1, sessions[:1]),
    )
    assert_rows(
        attendance.class_rosters(spark, tables).drop("student_name"),
        [(1, 1, 10, 1, 2), (1, 2, 10, 2, 2), (2, 2, 11, 1, 1)],
    )


def test_retention_tracks_cohort_across_skipped_year(spark):
    sessions = [session(1, on=date(2022, 12, 31)), session(2, on=date(2024, 1, 1))]
    enrolments = (
        enrolled(1, sessions) + enrolled(2, sessions[:1]) + enrolled(3, sessions[1:])
    )
    tables = make_tables(spark, camp_schedule=sessions, student_schedule=enrolments)
    expected = [(2022, 2022, 2, 1.0), (2022, 2024, 1, 0.5), (2024, 2024, 1, 1.0)]
    assert_rows(attendance.student_retention(spark, tables), expected)


def test_permission_periods_merge_when_adjacent_but_not_across_gaps(spark):
    periods = [(0, 1), (2, 3), (5, None), (6, 7), (4, 3)]
    tables = make_tables(
        spark, student_consents=[consent("permission", 1, *p) for p in periods]
    )
    expected = [(1, 1, day(0), day(3), 2), (1, 1, day(5), None, 2)]
    assert_rows(consents.merge_permission_periods(spark, tables), expected)


def test_strictest_medical_release_applies_through_end_date(spark):
    sessions = [session(n, on=day(n)) for n in range(4)]
    tables = make_tables(
        spark,
        camp_schedule=sessions,
        student_schedule=enrolled(1, sessions),
        student_consents=[consent("release", 1, 1, None), consent("release", 3, 2, 2)],
    )
    statuses = [
        ("none", False),
        ("consent", False),
        ("non_consent", True),
        ("consent", False),
    ]
    expected = [(1, day(n), *status) for n, status in enumerate(statuses)]
    assert_rows(consents.medical_release_coverage(spark, tables), expected)


def test_payments_match_fees_on_camp_year_string(spark):
    rows = [(1, 2, "2024"), (1, 1, "2024 "), (2, 2, "2024"), (2, 1, "24")]
    columns = ("student_id", "payment_status_id", "camp_year")
    tables = make_tables(
        spark,
        camp_users=[student(2, 7), user(7, emergency_phone_number="555")],
        camp_schedule=[session(1)],
        student_schedule=[{"student_id": n, "schedule_id": 1} for n in (1, 2, 3)],
        student_payments=[
            dict(zip(columns, row), payment_due_date=MONDAY) for row in rows
        ],
    )
    not_yet_due_df = fees.outstanding_payments(spark, tables, day(-3))
    assert_rows(not_yet_due_df, [(2, "2024", MONDAY, 0, 7, "555")])
    unpaid_df = fees.enrolled_without_payment(spark, tables).select(
        "student_id", "billed"
    )
    assert_rows(unpaid_df, [(2, True), (3, False)])


def test_contacts_and_households_of_blended_families(spark):
    parents = [user(1), user(2, emergency_phone_number="(555) 01"), user(3)]
    children = [student(4, 1, 2), student(5, 2, 2), student(6, 99)]
    tables = make_tables(spark, camp_users=parents + children)
    contacts_df = people.emergency_contacts(spark, tables)
    assert_rows(
        contacts_df.select("student_id", "first_phone", "second_phone"),
        [(4, "55501", None), (5, "55501", None), (6, None, None)],
    )
    expected = [*[(n, 1, 4, 2) for n in (1, 2, 4, 5)], (6, 6, 1, 1)]
    assert_rows(people.camp_households(spark, tables), expected)


def test_transfers_require_consecutive_sessions_in_different_buildings(spark):
    coordinates = {
        1: ("0", "0"),
        2: (" 0.0", "-90.000"),
        3: ("90.0000000000000000001", "0"),
    }
    lines = [line("user"), line("parent"), line("student")]
    for n, (latitude, longitude) in coordinates.items():
        lines.append(
            line("building", building_id=n, latitude=latitude, longitude=longitude)
        )
        lines.append(line("room", room_id=n, building_id=n))
    for n, room_id in enumerate([1, 1, 2, 3, None, 1]):
        times = {"start_time": f"1{n}:00:00", "end_time": f"1{n + 1}:00:05"}
        lines.append(line("schedule", schedule_id=n, room_id=room_id, **times))
        lines.append(line("student_schedule", schedule_id=n))
    transfers_df = transfers.building_transfers(
        spark, make_tables(spark, load_rows=with_line_ids(*lines))
    )
    quarter_circle = pytest.approx(math.pi / 2 * 6_371_000)
    assert sorted(transfers_df.collect()) == [
        (1, 2, 1, -5, quarter_circle),
        (2, 3, 1, -5, None),
    ]
