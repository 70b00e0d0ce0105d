-- Persons with a first paper touch and no qualifying email, by paper fiscal year.
WITH es AS (SELECT stream_key FROM streams WHERE product = 'Cultivate' AND sub_product = 'Inquiry Generation' AND list_contains(channel_list, 'email')),
ps_ AS (SELECT stream_key FROM streams WHERE product = 'Cultivate' AND sub_product = 'Inquiry Generation' AND list_contains(channel_list, 'paper')),
email AS (SELECT * FROM person_streams WHERE stream_key IN (SELECT stream_key FROM es)
  AND first_marketing_activity_key IN (SELECT marketing_activity_key FROM marketing_activity
                                       WHERE event_name IS NULL OR event_name NOT ILIKE '%parent%')),
paper AS (SELECT * FROM person_streams WHERE stream_key IN (SELECT stream_key FROM ps_)
  AND first_marketing_activity_key IN (SELECT marketing_activity_key FROM marketing_activity)),
p AS (SELECT person_id, min(first_marketing_activity_dt) AS pdt FROM paper WHERE person_id IS NOT NULL GROUP BY person_id)
SELECT CAST(year(pdt) + CASE WHEN month(pdt) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
  count(*) AS paper_only_persons
FROM p WHERE person_id NOT IN (SELECT person_id FROM email WHERE person_id IS NOT NULL)
GROUP BY 1
