-- Touches whose delivered fiscal year differs from the fiscal year of their touch time.
SELECT * FROM (
  SELECT *, CAST(year(first_marketing_activity_dt) + CASE WHEN month(first_marketing_activity_dt) >= 7 THEN 1 ELSE 0 END AS INTEGER)
         AS computed_fiscal_year
  FROM person_streams)
WHERE first_marketing_activity_fiscal_year IS DISTINCT FROM computed_fiscal_year
