WITH unpaid AS (
    SELECT student_id, lower(rtrim(camp_year, ' ')) AS camp_year,
           min(payment_due_date) FILTER (payment_status_id = 2) AS due_date
    FROM student_payments
    GROUP BY 1, 2
    HAVING count_if(payment_status_id = 2) > 0 AND count_if(payment_status_id = 1) = 0
)
SELECT unpaid.*, greatest(DATE '2024-05-15' - due_date, 0)::INTEGER AS days_overdue,
       s.primary_parent_id AS parent_id, p.emergency_phone_number AS parent_phone
FROM unpaid
LEFT JOIN camp_users s ON s.user_id = student_id
LEFT JOIN camp_users p ON p.user_id = s.primary_parent_id
