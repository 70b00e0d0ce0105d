-- Persons whose earliest email candidate time is shared by two or more touch rows.
WITH es AS (SELECT stream_key FROM streams WHERE product = 'Cultivate' AND sub_product = 'Inquiry Generation' AND list_contains(channel_list, 'email')),
ps_ AS (SELECT stream_key FROM streams WHERE product = 'Cultivate' AND sub_product = 'Inquiry Generation' AND list_contains(channel_list, 'paper')),
email AS (SELECT * FROM person_streams WHERE stream_key IN (SELECT stream_key FROM es)
  AND first_marketing_activity_key IN (SELECT marketing_activity_key FROM marketing_activity
                                       WHERE event_name IS NULL OR event_name NOT ILIKE '%parent%')),
paper AS (SELECT * FROM person_streams WHERE stream_key IN (SELECT stream_key FROM ps_)
  AND first_marketing_activity_key IN (SELECT marketing_activity_key FROM marketing_activity)),
c AS (SELECT * FROM email WHERE person_id IS NOT NULL AND first_marketing_activity_dt IS NOT NULL),
m AS (SELECT person_id, min(first_marketing_activity_dt) AS t FROM c GROUP BY person_id)
SELECT c.person_id, m.t AS first_marketing_activity_dt, count(*) AS tied_rows,
       count(DISTINCT c.stream_key) AS tied_streams
FROM c JOIN m ON c.person_id = m.person_id AND c.first_marketing_activity_dt = m.t
GROUP BY c.person_id, m.t HAVING count(*) >= 2
