-- The one-to-one call termination gate.
WITH c AS (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(termination_call_sk AS BIGINT) AS pk FROM terminate_calls WHERE route_call_sk IS NOT NULL AND termination_call_sk IS NOT NULL), p AS (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL),
q AS (SELECT
  (SELECT count(*) FROM terminate_calls WHERE route_call_sk IS NULL OR termination_call_sk IS NULL) AS invalid_keys,
  (SELECT count(*) FROM c WHERE fk NOT IN (SELECT k FROM p)) AS unmatched_children,
  (SELECT count(*) FROM p WHERE k NOT IN (SELECT fk FROM c)) AS missing_children,
  (SELECT count(*) FROM (SELECT fk FROM c GROUP BY fk HAVING count(*) > 1)) AS duplicate_parent_refs)
SELECT 'HAS_TERMINATION' AS rel_type, invalid_keys, unmatched_children, missing_children, duplicate_parent_refs,
       (invalid_keys = 0 AND unmatched_children = 0 AND missing_children = 0 AND duplicate_parent_refs = 0) AS passed
FROM q
