-- Distinct awarded tasks and deepest awarded task per peer.
WITH RECURSIVE d(task, depth) AS (
  SELECT title, 0 FROM tasks WHERE parent_task IS NULL
  UNION ALL
  SELECT t.title, d.depth + 1 FROM d JOIN tasks t ON t.parent_task = d.task),
awarded AS (SELECT DISTINCT c.peer, c.task FROM checks c WHERE EXISTS (SELECT 1 FROM xp x WHERE x.check_id = c.id))
SELECT a.peer, CAST(count(*) AS BIGINT) AS tasks_passed, CAST(max(d.depth) AS INTEGER) AS max_depth
FROM awarded a LEFT JOIN d ON d.task = a.task GROUP BY a.peer
