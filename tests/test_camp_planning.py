"""Test enrolment decisions and substitute assignments against row-by-row reference logic."""

from datetime import date, timedelta
from random import Random

import pytest

from tallyhouse.camp import requests, substitutes
from tallyhouse.camp.substitutes import assign_substitute_staff
from tallyhouse.sources import Store, open_tables
from tallyhouse.sources.tables import literal_table
from tests.lines import line, with_line_ids
from tests.support import assert_rows, make_tables


def reference_enrolment_decisions(request_rows, sessions, enrolments):
    """Yield the expected decision for each request in order, updating `enrolments` in place.

    Sessions are (day, start, end, active) tuples. Students 1 to 3 exist, and 3 is inactive.
    """

    def overlaps(left, right):
        return left[0] == right[0] and max(left[1], right[1]) < min(left[2], right[2])

    for line_id, student_id, schedule_id in request_rows:
        booked = {
            session: n
            for (student, session), n in enrolments.items()
            if student == student_id
        }
        if None in (student_id, schedule_id):
            yield line_id, "bad_value", None
        elif student_id > 3 or schedule_id not in sessions:
            yield line_id, "unknown", None
        elif student_id == 3 or not sessions[schedule_id][3]:
            yield line_id, "inactive", None
        elif schedule_id in booked:
            yield line_id, "duplicate", booked[schedule_id]
        elif conflicts := [
            n
            for session, n in booked.items()
            if overlaps(sessions[session], sessions[schedule_id])
        ]:
            yield line_id, "clash", min(conflicts)
        else:
            enrolments[student_id, schedule_id] = line_id
            yield line_id, "enrolled", None


@pytest.mark.parametrize("per_pass", [3, 500])
def test_enrolment_decisions_match_sequential_reference(
    spark, target, monkeypatch, per_pass
):
    monkeypatch.setattr(requests, "REQUESTS_PER_PASS", per_pass)
    rng = Random(per_pass)
    sessions = {}
    for schedule_id in range(30):
        start = rng.randint(11, 20)
        sessions[schedule_id] = (
            rng.randint(1, 2),
            start,
            start + rng.randint(-1, 3),
            schedule_id % 9,
        )
    camp_lines = [line("user", user_id=n, is_active=int(n != 3)) for n in (1, 2, 3, 4)]
    camp_lines += [line("parent"), *[line("student", student_id=n) for n in (1, 2, 3)]]
    for n, (day, start, end, active) in sessions.items():
        fields = {
            "start_time": f"{start}:00:00",
            "end_time": f"{end}:00:00",
            "is_active": active,
        }
        session = line(
            "schedule", schedule_id=n, class_id=n, class_date=f"2024-7-{day}", **fields
        )
        camp_lines += [line("class", class_id=n), session]
    request_rows = [
        (line_id, rng.choice([1, 1, 1, 2, 2, 3, 4, None]), rng.randint(0, 31))
        for line_id in range(1, 181)
    ]
    first_batch = request_rows[:90]
    second_batch = request_rows[90:]
    enrolments = {}

    lines = [
        line("student_schedule", student_id=student, schedule_id=schedule)
        for _, student, schedule in first_batch
    ]
    source = make_tables(spark, load_rows=with_line_ids(*lines, *camp_lines))
    expected = list(reference_enrolment_decisions(first_batch, sessions, enrolments))
    assert len({outcome for _, outcome, _ in expected}) == 6
    for _ in range(2):
        assert_rows(
            requests.process_enrolment_requests(spark, source, target), expected
        )

    store = Store(spark.newSession(), target)
    requests_df = literal_table(
        store.spark, second_batch, "line_id long, student_id long, schedule_id long"
    )
    assert_rows(
        requests.decide_enrolments(store, requests_df),
        reference_enrolment_decisions(second_batch, sessions, enrolments),
    )
    assert_rows(store["student_schedule"], enrolments)


def assert_valid_and_maximal(assignments_df, tables):
    sessions = (
        tables["camp_schedule"].where("is_active AND end_time > start_time").collect()
    )
    users = {user.user_id: user for user in tables["camp_users"].collect()}

    def is_eligible(user_id, day):
        user = users.get(user_id)
        is_instructor = (
            user and user.is_active and 2 in (user.role_ids or ()) and user.start_date
        )
        return is_instructor and user.start_date <= day <= (user.end_date or day)

    def can_cover(user_id, gap):
        return is_eligible(user_id, gap.class_date) and not any(
            other != gap
            and user_id in (other.staff_id, assignments.get(other.schedule_id))
            and other.class_date == gap.class_date
            and max(other.start_time, gap.start_time)
            < min(other.end_time, gap.end_time)
            for other in sessions
        )

    gaps = [row for row in sessions if not is_eligible(row.staff_id, row.class_date)]
    assignments = dict(assignments_df.select("schedule_id", "substitute_id").collect())
    assert_rows(
        assignments_df.drop("substitute_id"),
        [(g[0], g.class_date, g.staff_id) for g in gaps],
    )
    for gap in gaps:
        if (substitute_id := assignments[gap.schedule_id]) is None:
            assert not any(can_cover(user_id, gap) for user_id in users)
        else:
            assert can_cover(substitute_id, gap)


@pytest.mark.parametrize("folder", ["sample_folder", "odd_folder", "empty_folder"])
def test_substitute_assignments_are_valid_and_maximal(spark, request, folder):
    tables = open_tables(spark, request.getfixturevalue(folder))
    assert_valid_and_maximal(assign_substitute_staff(spark, tables), tables)


def test_assignments_are_independent_of_partitioning_when_understaffed(spark):
    rng, day = Random(2), date(2024, 7, 1)
    sessions = [
        {
            "schedule_id": schedule_id,
            "staff_id": rng.choice([None, None, None, 1, 2, 9]),
            "class_date": day + timedelta(schedule_id % 2),
            "start_time": (start := rng.randint(0, 6)),
            "end_time": start + rng.randint(0, 3),
            "is_active": True,
        }
        for schedule_id in range(50)
    ]
    staff_fields = {"is_active": True, "role_ids": [2], "start_date": day}
    users = [
        {"user_id": n, **staff_fields, "end_date": day if n == 2 else None}
        for n in (1, 2, 3)
    ]
    tables = make_tables(spark, camp_schedule=sessions, camp_users=users)
    assignments_df = assign_substitute_staff(spark, tables)
    assert_valid_and_maximal(assignments_df, tables)
    assert (
        0
        < assignments_df.where("substitute_id IS NULL").count()
        < assignments_df.count()
    )
    repartitioned = {name: df.repartition(5) for name, df in tables.items()}
    assert_rows(assign_substitute_staff(spark, repartitioned), assignments_df)


def test_one_instructor_is_assigned_consecutive_sessions_in_single_pass(
    spark, monkeypatch
):
    calls = []
    original_match = substitutes._match
    day = date(2024, 7, 1)
    monkeypatch.setattr(
        substitutes, "_match", lambda *args: calls.append(1) or original_match(*args)
    )
    sessions = [
        {
            "schedule_id": n,
            "class_date": day,
            "start_time": n,
            "end_time": n + 1,
            "is_active": True,
        }
        for n in range(16)
    ]
    users = [{"user_id": 1, "is_active": True, "role_ids": [2], "start_date": day}]
    tables = make_tables(spark, camp_schedule=sessions, camp_users=users)
    assert_rows(
        assign_substitute_staff(spark, tables).select("substitute_id"), [(1,)] * 16
    )
    assert len(calls) == 1
