-- Persons ranked by touch rows, all with rank at most 100.
SELECT person_id, touch_rows, rank FROM (
  SELECT person_id, count(*) AS touch_rows, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM person_streams WHERE person_id IS NOT NULL GROUP BY person_id)
WHERE rank <= 100
