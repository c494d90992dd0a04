WITH
-- include: plans/cells
SELECT line_id,
       (max(value) FILTER (column_name = 'creation_date'))::TIMESTAMP AS creation_date,
       (max(value) FILTER (column_name = 'approve_date'))::TIMESTAMP AS approve_date,
       (max(value) FILTER (column_name = 'paid_date'))::TIMESTAMP AS paid_date,
       (count(value) FILTER (text LIKE '%now%'))::INTEGER AS stamped
FROM cells
WHERE table_name = 'report' AND kind = 'stamp'
GROUP BY line_id
