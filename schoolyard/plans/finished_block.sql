-- Checks of block C's greatest title with a P2P Success and an autotest Success.
WITH last AS (SELECT max(title) AS task FROM tasks
              WHERE regexp_extract(title, '(?s)^(.+?)[0-9]', 1) = 'C')
SELECT c.peer, c.date AS day
FROM checks c
JOIN p2p p ON p.check_id = c.id
JOIN verter v ON v.check_id = c.id
WHERE c.task = (SELECT task FROM last) AND p.state = 'Success' AND v.state = 'Success'
