SELECT expense_id, attendees_count != 0 AS as_bit,
       try_cast(attendees_count AS UTINYINT)::SMALLINT AS as_tinyint,
       try_cast(attendees_count AS SMALLINT) AS as_smallint,
       attendees_count::DECIMAL(20, 2) AS as_money, as_tinyint IS NOT NULL AS fits
FROM expenses
