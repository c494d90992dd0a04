SELECT schedule_id, class_date, staff_id,
       CASE WHEN staff_id IS NULL THEN 'unassigned'
            WHEN start_date IS NULL THEN 'not_staff'
            WHEN class_date NOT BETWEEN start_date AND coalesce(end_date, class_date)
                THEN 'not_employed'
            WHEN NOT u.is_active THEN 'inactive'
            WHEN list_contains(role_ids, 2) IS NOT TRUE THEN 'not_instructor' END AS problem
FROM camp_schedule s LEFT JOIN camp_users u ON user_id = staff_id
WHERE s.is_active AND problem IS NOT NULL
