-- Touches that cannot be attributed, with the first failed check.
SELECT * FROM (
  SELECT ps.*,
    CASE WHEN person_id IS NULL THEN 'person_missing'
         WHEN first_marketing_activity_dt IS NULL THEN 'time_missing'
         WHEN stream_key IS NULL OR stream_key NOT IN (SELECT stream_key FROM streams) THEN 'stream_missing'
         WHEN first_marketing_activity_key IS NULL
           OR first_marketing_activity_key NOT IN (SELECT marketing_activity_key FROM marketing_activity)
           THEN 'activity_missing' END AS reason
  FROM person_streams ps)
WHERE reason IS NOT NULL
