-- One row per distinct seq, numbered after the largest p2p id in seq order.
SELECT seq, checked, checker, task, status, time,
       CAST(row_number() OVER (ORDER BY seq) + (SELECT coalesce(max(id), 0) FROM p2p) AS BIGINT) AS id
FROM (SELECT DISTINCT seq, checked, checker, task, status, time FROM review_commands) c
