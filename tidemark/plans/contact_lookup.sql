-- Every contact row for one key; without a given key, the lowest key in the table.
SELECT * FROM contact_streams
WHERE contact_key = (SELECT min(contact_key) FROM contact_streams)
