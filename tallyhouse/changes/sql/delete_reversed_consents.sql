SELECT * FROM student_consents WHERE end_date IS NULL OR end_date >= start_date
