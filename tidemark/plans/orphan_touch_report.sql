-- Touches pointing at a missing campaign or activity, per reason.
WITH f AS (
  SELECT person_id,
    stream_key IS NULL OR stream_key NOT IN (SELECT stream_key FROM streams) AS stream_missing,
    first_marketing_activity_key IS NULL
      OR first_marketing_activity_key NOT IN (SELECT marketing_activity_key FROM marketing_activity) AS activity_missing
  FROM person_streams)
SELECT 'stream_missing' AS reason, count(*) AS touch_rows, count(DISTINCT person_id) AS persons
FROM f WHERE stream_missing HAVING count(*) > 0
UNION ALL
SELECT 'activity_missing', count(*), count(DISTINCT person_id)
FROM f WHERE activity_missing HAVING count(*) > 0
