-- Per campaign: runs of UTC load days with no touch row, between its first and last load day.
WITH days AS (
  SELECT DISTINCT stream_key, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day
  FROM person_streams WHERE stream_key IS NOT NULL AND loaded_at IS NOT NULL),
span AS (
  SELECT stream_key, min(load_day) AS first_day, max(load_day) AS last_day FROM days GROUP BY stream_key),
calendar AS (
  SELECT stream_key, CAST(d AS DATE) AS load_day
  FROM span, generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)),
missing AS (
  SELECT c.stream_key, c.load_day FROM calendar c
  WHERE NOT EXISTS (SELECT 1 FROM days x WHERE x.stream_key = c.stream_key AND x.load_day = c.load_day))
SELECT stream_key, min(load_day) AS gap_start, max(load_day) AS gap_end, count(*) AS gap_days
FROM (SELECT stream_key, load_day,
             load_day - CAST(row_number() OVER (PARTITION BY stream_key ORDER BY load_day) AS INTEGER) AS run
      FROM missing) m
GROUP BY stream_key, run
