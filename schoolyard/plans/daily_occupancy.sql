-- Distinct peers, entries and exits per date.
SELECT date, CAST(count(DISTINCT peer) AS BIGINT) AS peers,
       CAST(count(*) FILTER (WHERE state = 1) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE state = 2) AS BIGINT) AS exits
FROM time_tracking GROUP BY date
