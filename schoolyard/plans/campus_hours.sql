-- Visits, closed visits and their total time per peer and month.
WITH v AS (
WITH d AS (
  SELECT id, peer, date, time, state,
         lead(state) OVER w AS n_state, lead(date) OVER w AS n_date, lead(time) OVER w AS n_time
  FROM time_tracking WHERE state IN (1, 2)
  WINDOW w AS (PARTITION BY peer ORDER BY date, time, id))
SELECT id AS entry_id, peer, date AS entry_date, time AS entry_time,
       CASE WHEN n_state = 2 THEN n_date END AS exit_date,
       CASE WHEN n_state = 2 THEN n_time END AS exit_time,
       CASE WHEN n_state = 2 THEN CAST(n_date - date AS BIGINT) * 86400000000 + n_time - time END AS duration_us
FROM d WHERE state = 1
)
SELECT peer, strftime(entry_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(exit_date) AS BIGINT) AS closed_visits, CAST(coalesce(sum(duration_us), 0) AS BIGINT) AS total_us
FROM v GROUP BY 1, 2
