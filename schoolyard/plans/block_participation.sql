-- Shares of peers who started C, SQL, both and neither.
WITH started AS (
  SELECT peer,
         bool_or(regexp_extract(task, '(?s)^(.+?)[0-9]', 1) = 'C') AS b1,
         bool_or(regexp_extract(task, '(?s)^(.+?)[0-9]', 1) = 'SQL') AS b2
  FROM checks GROUP BY peer),
every AS (SELECT p.nickname, coalesce(s.b1, false) AS b1, coalesce(s.b2, false) AS b2
          FROM peers p LEFT JOIN started s ON s.peer = p.nickname)
SELECT CAST(round(100.0 * count(*) FILTER (WHERE b1) / count(*)) AS BIGINT) AS started_block_1,
       CAST(round(100.0 * count(*) FILTER (WHERE b2) / count(*)) AS BIGINT) AS started_block_2,
       CAST(round(100.0 * count(*) FILTER (WHERE b1 AND b2) / count(*)) AS BIGINT) AS started_both_blocks,
       CAST(100 - round(100.0 * count(*) FILTER (WHERE b1 OR b2) / count(*)) AS BIGINT) AS didnt_start_any_block
FROM every
HAVING count(*) > 0
