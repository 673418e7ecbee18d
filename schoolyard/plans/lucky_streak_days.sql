-- Days with a run of at least 5 consecutive good results, by gaps and islands.
WITH good_checks AS (
  SELECT DISTINCT x.check_id FROM xp x JOIN checks c ON c.id = x.check_id
  JOIN tasks t ON t.title = c.task WHERE x.xp_amount * 5 >= t.max_xp * 4),
ev AS (
  SELECT c.date, p.time, p.id,
         (p.state = 'Success' AND p.check_id IN (SELECT check_id FROM good_checks)) AS good
  FROM p2p p JOIN checks c ON c.id = p.check_id
  WHERE p.state IN ('Success', 'Failure') AND p.time IS NOT NULL),
g AS (
  SELECT *, sum(CASE WHEN good THEN 0 ELSE 1 END)
              OVER (PARTITION BY date ORDER BY time, id ROWS UNBOUNDED PRECEDING) AS grp
  FROM ev)
SELECT date AS day
FROM (SELECT date, grp, count(*) AS len FROM g WHERE good GROUP BY date, grp) runs
GROUP BY date HAVING max(len) >= 5
