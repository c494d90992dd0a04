-- The declarations, restated apart from the library's. A column is its name and type, followed by
-- "?" if optional, "key" if part of the primary key and ">table" if it refers to one.
declarations(model_name, table_name, is_audited, definition) AS (VALUES
    ('expense', 'employee', false, 'employee_id id key, first_name text50, last_name text50,
        email_address text30, is_active_flag bit, cost_center int, employee_given_budget money,
        manager_id id ?'),
    ('expense', 'expense', false, 'expense_id id key, is_deleted_flag bit ?,
        expense_category text20, attendees_count int, expense_amount money,
        expense_currency text10, receipt_attach bit, transaction_date stamp'),
    ('expense', 'exception', false, 'exception_code text50, exception_message text100,
        severity_level text20, expense_id id ? >expense'),
    ('expense', 'report', false, 'report_id identity, report_name text60, report_purpose text60,
        employee_id id ? >employee, creation_date stamp, paid_date stamp ?, approve_date stamp ?,
        exception_count int ?, is_receipt_attach bit ?, is_receipt_required bit,
        approve_by text50 ?, employee_amount_reimbursement money ?, expense_id id ? >expense'),
    ('camp', 'roles', true, 'role_id int key, role_name text40, is_active bit'),
    ('camp', 'user', true, 'user_id id key, pwd text30, uid uuid, first_name text40,
        last_name text40, is_active bit'),
    ('camp', 'map_user_role', false, 'user_id id ? >user, role_id int ? >roles, created_date stamp'),
    ('camp', 'parent', true, 'parent_id id key >user, emergency_phone_number text40'),
    ('camp', 'student', true, 'student_id id key >user, date_of_birth date,
        primary_parent_id id >parent, secondary_parent_id id ? >parent'),
    ('camp', 'staff', true, 'staff_id id key >user, phone text40, start_date date, end_date date ?'),
    ('camp', 'building', true, 'building_id id key, building_name text40, latitude text40,
        longitude text40, is_active bit'),
    ('camp', 'room', true, 'room_id id key, room_name text40, phone text40 ?,
        building_id id ? >building, is_active bit'),
    ('camp', 'class', true, 'class_id id key, class_name text40, is_active bit'),
    ('camp', 'payment_status', true, 'payment_status_id tinyint key, payment_status text40,
        is_active bit'),
    ('camp', 'map_student_payment', true, 'student_id id key >student,
        payment_status_id tinyint key >payment_status, payment_date date ?, payment_due_date date,
        camp_year char4 key'),
    ('camp', 'permission_type', true, 'permission_type_id int key, permission_type text40,
        permission_type_desc text255, is_active bit'),
    ('camp', 'release_type', true, 'release_type_id int key, release_type text40,
        release_type_desc text255, is_active bit'),
    ('camp', 'map_student_permission', true, 'student_id id key >student,
        permission_type_id int key >permission_type, permission_start_date date key,
        permission_end_date date ?'),
    ('camp', 'map_student_release', true, 'student_id id key >student,
        release_type_id int key >release_type, release_start_date date key,
        release_end_date date ?'),
    ('camp', 'schedule', true, 'schedule_id id key, class_id id ? >class, room_id id ? >room,
        staff_id id ? >staff, class_date date, start_time time, end_time time, is_active bit'),
    ('camp', 'student_schedule', false, 'student_id id key >student, schedule_id id key >schedule'),
    ('camp', 'notifications', false, 'notification_id identity, schedule_id id >schedule,
        notify_status bit, created_date stamp'),
    ('camp', 'role_authorization', true, 'role_id int key >roles, object_name text255 key,
        is_active bit')
), declared_words AS (
    SELECT model_name, table_name, string_split(unnest(string_split_regex(
        definition || if(is_audited, ', created_date stamp, updated_date stamp', ''), ',\s*'
    )), ' ') AS words
    FROM declarations
), declared AS (
    SELECT model_name, table_name, words[1] AS column_name,
           regexp_extract(words[2], '[a-z]+') AS kind,
           try_cast(regexp_extract(words[2], '[0-9]+') AS INTEGER) AS width,
           NOT list_contains(words, '?') AS is_required, list_contains(words, 'key') AS is_key,
           if(words[-1] LIKE '>%', words[-1][2:], NULL) AS parent
    FROM declared_words
), lines AS (
    SELECT load_rows.*, known IS NOT NULL AS is_declared,
           len(literals) = len(column_names) AND list_unique(column_names) = len(column_names)
               AND list_has_all(known, column_names) AS is_well_formed
    FROM load_rows
    LEFT JOIN (SELECT model_name, table_name, list(column_name) AS known FROM declared GROUP BY ALL)
        USING (model_name, table_name)
), texts AS (
    SELECT line_id, declared.*, literals[list_position(column_names, column_name)] AS text
    FROM lines JOIN declared USING (model_name, table_name)
    WHERE is_well_formed AND kind != 'identity'
), cells AS (
    SELECT *,
    -- include: functions/canonical_value
    AS value
    FROM texts
)
