-- Per person: first touch time, touch rows, campaigns reached, any engagement.
SELECT person_id, min(first_marketing_activity_dt) AS first_touch_dt, count(*) AS touch_rows,
  count(DISTINCT stream_key) AS streams_touched, count(first_engagement_activity_dt) > 0 AS engaged
FROM person_streams WHERE person_id IS NOT NULL GROUP BY person_id
