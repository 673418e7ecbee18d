-- Walk each task's parents, stopping after a revisit; keep the smallest distance.
WITH RECURSIVE parent AS (
  SELECT title AS node, parent_task AS parent FROM tasks
  WHERE parent_task IN (SELECT title FROM tasks)),
walk(task, cur, distance, seen) AS (
  SELECT node, parent, 1, [node] FROM parent
  UNION ALL
  SELECT w.task, p.parent, w.distance + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN parent p ON p.node = w.cur
  WHERE NOT list_contains(w.seen, w.cur))
SELECT task, cur AS ancestor, CAST(min(distance) AS INTEGER) AS distance
FROM walk GROUP BY task, cur
