WITH
-- include: camp/attended
SELECT a.student_id, class_date,
       coalesce(['consent', 'exception', 'non_consent'][max(type_id)], 'none') AS status,
       count(DISTINCT type_id) > 1 AS conflicting
FROM attended a
LEFT JOIN student_consents c ON c.student_id = a.student_id
    AND consent_kind = 'release' AND type_id IN (1, 2, 3)
    AND class_date BETWEEN start_date AND coalesce(end_date, class_date)
GROUP BY a.student_id, class_date
