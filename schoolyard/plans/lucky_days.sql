-- Days with at least 5 (P2P Success x award of at least 80% of max) rows.
WITH j AS (
  SELECT c.date, p.state
  FROM checks c
  JOIN p2p p ON p.check_id = c.id AND p.state IN ('Success', 'Failure')
  JOIN xp x ON x.check_id = c.id
  JOIN tasks t ON t.title = c.task
  WHERE x.xp_amount * 5 >= t.max_xp * 4)
SELECT date AS day FROM j GROUP BY date
HAVING count(*) FILTER (WHERE state = 'Success') >= 5
