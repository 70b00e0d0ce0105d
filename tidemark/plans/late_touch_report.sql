-- Per UTC load month: rows, rows loaded over 30 days late, rows loaded before the touch.
WITH d AS (
  SELECT strftime(timezone('UTC', loaded_at), '%Y-%m') AS load_month,
         epoch_us(loaded_at) - epoch_us(first_marketing_activity_dt) AS delay
  FROM person_streams)
SELECT load_month, count(*) AS loaded_rows,
  count(*) FILTER (WHERE delay > 2592000000000) AS late_rows,
  count(*) FILTER (WHERE delay < 0) AS early_rows,
  CAST(max(CASE WHEN delay > 2592000000000 THEN floor(delay / 86400000000) END) AS INTEGER) AS max_late_days
FROM d GROUP BY load_month
