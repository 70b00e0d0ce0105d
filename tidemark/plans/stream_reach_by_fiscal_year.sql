-- Per campaign and fiscal year: touch rows, persons and engaged persons.
SELECT stream_key, fiscal_year, count(*) AS touch_rows, count(DISTINCT person_id) AS persons,
  count(DISTINCT CASE WHEN first_engagement_activity_dt IS NOT NULL THEN person_id END) AS engaged_persons
FROM (SELECT *, CAST(year(first_marketing_activity_dt)
              + CASE WHEN month(first_marketing_activity_dt) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year
      FROM person_streams)
GROUP BY stream_key, fiscal_year
