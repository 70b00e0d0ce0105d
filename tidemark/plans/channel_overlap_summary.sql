-- Persons per combination of channels reached through their campaigns.
WITH pairs AS (
  SELECT DISTINCT ps.person_id, ps.stream_key FROM person_streams ps
  WHERE ps.person_id IS NOT NULL AND ps.stream_key IN (SELECT stream_key FROM streams)),
el AS (
  SELECT DISTINCT stream_key, ch FROM (SELECT stream_key, unnest(channel_list) AS ch FROM streams)
  WHERE ch IS NOT NULL),
per AS (
  SELECT p.person_id, coalesce(list_sort(list_distinct(list(el.ch))), []) AS channels
  FROM pairs p LEFT JOIN el ON p.stream_key = el.stream_key GROUP BY p.person_id)
SELECT channels, count(*) AS persons FROM per GROUP BY channels
