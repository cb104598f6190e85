-- Paid amount per claim (non-void payments, largest amount per payment) against its settlement.
WITH s AS (
  SELECT claim_sk,
         CASE WHEN count(*) = count(settlement_amt) AND min(settlement_amt) = max(settlement_amt)
                   AND regexp_full_match(min(settlement_amt), '-?[0-9]{1,16}(\.[0-9]{1,2})?')
              THEN CAST(min(settlement_amt) AS DECIMAL(18,2)) END AS settlement_amt
  FROM fact_claim WHERE claim_sk IS NOT NULL GROUP BY claim_sk
), p AS (
  SELECT claim_sk, payment_sk, max(payment_amt) AS amt, bool_or(upper(trim(payment_status_cd)) = 'VOID') AS void
  FROM claim_payment WHERE claim_sk IS NOT NULL AND payment_sk IS NOT NULL GROUP BY 1, 2
), paid AS (SELECT claim_sk, sum(amt) AS paid, count(*) AS payments FROM p WHERE NOT coalesce(void, false) GROUP BY 1)
SELECT s.claim_sk, s.settlement_amt, CAST(coalesce(paid.paid, 0) AS DECIMAL(38,2)) AS paid_amt,
       coalesce(paid.payments, 0) AS payments,
       CAST(coalesce(paid.paid, 0) - s.settlement_amt AS DECIMAL(38,2)) AS balance
FROM s LEFT JOIN paid USING (claim_sk)
