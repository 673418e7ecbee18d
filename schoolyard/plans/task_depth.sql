-- Depth below a root, by recursion from every root.
WITH RECURSIVE d(task, prev_count) AS (
  SELECT title, 0 FROM tasks WHERE parent_task IS NULL
  UNION ALL
  SELECT t.title, d.prev_count + 1 FROM d JOIN tasks t ON t.parent_task = d.task)
SELECT task, CAST(prev_count AS INTEGER) AS prev_count FROM d
