-- Activities whose event name is null or holds no 'parent' in any letter case.
SELECT marketing_activity_key, event_name FROM marketing_activity
WHERE event_name IS NULL OR event_name NOT ILIKE '%parent%'
