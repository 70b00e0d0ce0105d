-- First email contacts with every application-generation audience of the person.
WITH es AS (SELECT stream_key FROM streams WHERE product = 'Cultivate' AND sub_product = 'Inquiry Generation' AND list_contains(channel_list, 'email')),
ps_ AS (SELECT stream_key FROM streams WHERE product = 'Cultivate' AND sub_product = 'Inquiry Generation' AND list_contains(channel_list, 'paper')),
email AS (SELECT * FROM person_streams WHERE stream_key IN (SELECT stream_key FROM es)
  AND first_marketing_activity_key IN (SELECT marketing_activity_key FROM marketing_activity
                                       WHERE event_name IS NULL OR event_name NOT ILIKE '%parent%')),
paper AS (SELECT * FROM person_streams WHERE stream_key IN (SELECT stream_key FROM ps_)
  AND first_marketing_activity_key IN (SELECT marketing_activity_key FROM marketing_activity)),
e AS (SELECT person_id, min(first_marketing_activity_dt) AS dt FROM email GROUP BY person_id)
SELECT e.person_id, a.audience, e.dt AS first_marketing_activity_dt
FROM e LEFT JOIN (SELECT person_id, audience FROM person_sub_products
                  WHERE product = 'Apply' AND sub_product = 'Application Generation') a
  ON e.person_id = a.person_id
