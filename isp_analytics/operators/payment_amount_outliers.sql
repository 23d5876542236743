-- Payments more than five median distances from the median amount of their application.
WITH p AS (SELECT DISTINCT payment_id, application_id, payment_date, amount FROM payment WHERE application_id IS NOT NULL AND amount IS NOT NULL),
u AS (SELECT application_id, quantile_disc(amount, 0.5) AS usual FROM p GROUP BY 1 HAVING count(*) >= 5),
s AS (SELECT application_id, quantile_disc(abs(amount - usual), 0.5) AS spread FROM p JOIN u USING (application_id) GROUP BY 1)
SELECT payment_id, application_id, payment_date, amount, usual, spread, amount - usual AS difference
FROM p JOIN u USING (application_id) JOIN s USING (application_id) WHERE abs(amount - usual) > 5 * spread
