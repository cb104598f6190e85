-- Paid-claims development triangle: payments per accident quarter and quarters since.
WITH claim AS (
  SELECT claim_sk, date_trunc('quarter', min(CASE WHEN regexp_full_match(loss_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                  THEN try_cast(loss_dt AS DATE) END))::DATE AS accident_quarter
  FROM fact_claim WHERE claim_sk IS NOT NULL GROUP BY claim_sk
), payment AS (
  SELECT payment_sk, min(claim_sk) AS claim_sk, min(payment_dt) AS payment_dt, coalesce(max(payment_amt), 0) AS amount
  FROM claim_payment WHERE payment_sk IS NOT NULL
  GROUP BY payment_sk HAVING NOT coalesce(bool_or(upper(trim(payment_status_cd)) = 'VOID'), false)
), counted AS (
  SELECT accident_quarter, payment_dt, amount, greatest(0, datediff('quarter', accident_quarter, payment_dt)) AS dev_quarter
  FROM payment JOIN claim USING (claim_sk) WHERE accident_quarter IS NOT NULL
), cell AS (
  SELECT accident_quarter, claims, unnest(range(0, 1 + greatest(0, coalesce(
           datediff('quarter', accident_quarter, (SELECT max(payment_dt) FROM counted)), 0)))) AS dev_quarter
  FROM (SELECT accident_quarter, count(*) AS claims FROM claim WHERE accident_quarter IS NOT NULL GROUP BY 1)
)
SELECT accident_quarter, dev_quarter::INT AS dev_quarter, claims,
  (SELECT coalesce(sum(amount), 0) FROM counted p
   WHERE p.accident_quarter = cell.accident_quarter AND p.dev_quarter = cell.dev_quarter)::DECIMAL(38,2) AS paid,
  (SELECT coalesce(sum(amount), 0) FROM counted p
   WHERE p.accident_quarter = cell.accident_quarter AND p.dev_quarter <= cell.dev_quarter)::DECIMAL(38,2) AS cumulative_paid
FROM cell
