-- Checks made before the peer had XP for the task's prerequisite.
SELECT c.id, c.peer, c.task, t.parent_task
FROM checks c JOIN tasks t ON t.title = c.task
WHERE t.parent_task IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM checks c2 JOIN xp x ON x.check_id = c2.id
                  WHERE c2.peer = c.peer AND c2.task = t.parent_task AND c2.date <= c.date)
