-- By fiscal year of first email: emailed persons, with paper, paper first, same day.
WITH es AS (SELECT stream_key FROM streams WHERE product = 'Cultivate' AND sub_product = 'Inquiry Generation' AND list_contains(channel_list, 'email')),
ps_ AS (SELECT stream_key FROM streams WHERE product = 'Cultivate' AND sub_product = 'Inquiry Generation' AND list_contains(channel_list, 'paper')),
email AS (SELECT * FROM person_streams WHERE stream_key IN (SELECT stream_key FROM es)
  AND first_marketing_activity_key IN (SELECT marketing_activity_key FROM marketing_activity
                                       WHERE event_name IS NULL OR event_name NOT ILIKE '%parent%')),
paper AS (SELECT * FROM person_streams WHERE stream_key IN (SELECT stream_key FROM ps_)
  AND first_marketing_activity_key IN (SELECT marketing_activity_key FROM marketing_activity)),
e AS (SELECT person_id, min(first_marketing_activity_dt) AS edt FROM email WHERE person_id IS NOT NULL GROUP BY person_id),
p AS (SELECT person_id, min(first_marketing_activity_dt) AS pdt FROM paper WHERE person_id IS NOT NULL GROUP BY person_id),
d AS (SELECT e.person_id, edt, pdt, datediff('day', CAST(edt AS DATE), CAST(pdt AS DATE)) AS lag
      FROM e LEFT JOIN p ON e.person_id = p.person_id)
SELECT CAST(year(edt) + CASE WHEN month(edt) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
  count(*) AS emailed_persons, count(pdt) AS with_paper,
  count(*) FILTER (WHERE lag < 0) AS paper_before_email, count(*) FILTER (WHERE lag = 0) AS same_day
FROM d GROUP BY 1
