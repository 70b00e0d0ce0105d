-- Each distinct touch row once.
SELECT DISTINCT * FROM person_streams
