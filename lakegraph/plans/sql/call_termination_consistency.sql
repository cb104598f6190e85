-- Calls without exactly one termination, with a foreign contact id, or terminated before they started.
WITH calls AS (SELECT route_call_sk, min(call_start_dtm) AS first_start FROM route_call_details WHERE route_call_sk IS NOT NULL GROUP BY 1),
cc AS (SELECT DISTINCT route_call_sk, lower(trim(contact_id)) AS cid FROM route_call_details WHERE route_call_sk IS NOT NULL),
t AS (SELECT * FROM terminate_calls WHERE route_call_sk IS NOT NULL),
n AS (SELECT route_call_sk, count(DISTINCT termination_call_sk) AS n FROM t GROUP BY 1),
mm AS (SELECT DISTINCT t.route_call_sk FROM t WHERE NOT EXISTS (
         SELECT 1 FROM cc WHERE cc.route_call_sk = t.route_call_sk AND cc.cid IS NOT DISTINCT FROM lower(trim(t.contact_id)))),
ea AS (SELECT DISTINCT t.route_call_sk FROM t JOIN calls USING (route_call_sk) WHERE t.termination_dtm < calls.first_start),
o AS (
  SELECT c.route_call_sk, CAST(coalesce(n.n, 0) AS INTEGER) AS terminations, mm.route_call_sk IS NOT NULL AS contact_mismatch,
         ea.route_call_sk IS NOT NULL AS early_termination
  FROM calls c LEFT JOIN n USING (route_call_sk) LEFT JOIN mm USING (route_call_sk) LEFT JOIN ea USING (route_call_sk))
SELECT * FROM o WHERE terminations <> 1 OR contact_mismatch OR early_termination
