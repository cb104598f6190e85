-- The twenty customers with the most distinct calls (ties: smaller key).
WITH per AS (SELECT customer_sk, count(DISTINCT route_call_sk) AS calls FROM route_call_details
             WHERE customer_sk IS NOT NULL AND route_call_sk IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, customer_sk) AS INTEGER) AS rank, customer_sk, calls
FROM per ORDER BY calls DESC, customer_sk LIMIT 20
