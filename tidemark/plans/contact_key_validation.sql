-- Contact keys that are not canonical lower-case UUID text, with the reason.
SELECT contact_key, person_id, stream_key,
  CASE WHEN trim(contact_key) <> contact_key
        AND regexp_full_match(lower(trim(contact_key)), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
         THEN 'blank_padded'
       WHEN regexp_full_match(lower(contact_key), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
         THEN 'upper_case'
       ELSE 'malformed' END AS reason
FROM contact_streams
WHERE NOT regexp_full_match(contact_key, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
