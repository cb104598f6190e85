-- The claim extract's dates and amounts arrive as text: six retyped columns, none allowed.
SELECT 'fact_claim' AS table_name, c.column_name, 'retyped' AS change, r.registered_type, 'string' AS actual_type,
       false AS allowed
FROM information_schema.columns c
JOIN (VALUES ('loss_dt', 'date'), ('reported_dt', 'date'), ('closed_dt', 'date'), ('claimed_amt', 'decimal(18,2)'),
             ('approved_amt', 'decimal(18,2)'), ('settlement_amt', 'decimal(18,2)')) AS r(column_name, registered_type)
  ON c.column_name = r.column_name
WHERE c.table_name = 'fact_claim' AND c.data_type = 'VARCHAR'
