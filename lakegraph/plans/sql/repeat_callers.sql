-- Calls within seven days after the same customer's previous (strictly earlier) call.
WITH c AS (
  SELECT route_call_sk, min(customer_sk) AS customer_sk, min(call_start_dtm) AS st
  FROM route_call_details WHERE route_call_sk IS NOT NULL AND customer_sk IS NOT NULL GROUP BY 1
), p AS (
  SELECT a.route_call_sk, a.customer_sk, a.st,
         arg_max(b.route_call_sk, (b.st, b.route_call_sk)) AS prev_key, max(b.st) AS prev_st
  FROM c a JOIN c b ON a.customer_sk = b.customer_sk AND b.st < a.st
  GROUP BY 1, 2, 3)
SELECT route_call_sk, customer_sk, prev_key AS prev_route_call_sk,
       CAST(floor((epoch_us(st) - epoch_us(prev_st)) / 1000000) AS BIGINT) AS gap_sec
FROM p WHERE epoch_us(st) - epoch_us(prev_st) <= CAST(604800000000 AS BIGINT)
