-- Per request type: requests, open, lower-median resolution hours, share within 48 hours.
WITH best AS (
  SELECT service_request_sk, upper(trim(request_type_cd)) AS request_type, closed_dtm AS closed, resolution_hrs AS hrs
  FROM service_request WHERE service_request_sk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY service_request_sk
                             ORDER BY closed_dtm DESC NULLS LAST, request_status_cd ASC NULLS FIRST, request_type_cd NULLS FIRST, resolution_hrs NULLS FIRST) = 1
), ranked AS (
  SELECT request_type, hrs, row_number() OVER (PARTITION BY request_type ORDER BY hrs) AS rk,
         count(hrs) OVER (PARTITION BY request_type) AS n
  FROM best WHERE hrs IS NOT NULL)
SELECT b.request_type, count(*) AS requests, count(*) FILTER (WHERE b.closed IS NULL) AS open,
       CAST((SELECT min(hrs) FROM ranked r WHERE r.request_type IS NOT DISTINCT FROM b.request_type AND r.rk = CAST(ceil(r.n / 2.0) AS BIGINT)) AS INTEGER) AS median_hrs,
       CAST(count(*) FILTER (WHERE b.hrs <= 48) AS DOUBLE) / nullif(count(b.hrs), 0) AS within_48h
FROM best b GROUP BY b.request_type
