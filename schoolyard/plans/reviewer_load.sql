-- Reviews started per reviewer and month.
SELECT p.checking_peer, strftime(c.date, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT p.check_id) AS BIGINT) AS checks
FROM p2p p JOIN checks c ON c.id = p.check_id WHERE p.state = 'Start' GROUP BY 1, 2
