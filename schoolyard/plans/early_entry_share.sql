-- Share of birth-month door records before noon, per month.
SELECT strftime(tt.date, '%Y-%m') AS month,
       CAST(round(100.0 * count(*) FILTER (WHERE tt.time < 43200000000) / count(*)) AS BIGINT) AS percentage
FROM time_tracking tt JOIN peers p ON tt.peer = p.nickname
WHERE month(p.birthday) = month(tt.date)
GROUP BY 1 ORDER BY 1
