-- Reviewer success share against the share expected from the tasks reviewed.
WITH r AS (SELECT p.checking_peer, c.task, CASE WHEN p.state = 'Success' THEN 1.0 ELSE 0.0 END AS ok
           FROM p2p p JOIN checks c ON c.id = p.check_id WHERE p.state IN ('Success', 'Failure')),
t AS (SELECT task, avg(ok) AS rate FROM r GROUP BY task)
SELECT r.checking_peer, CAST(count(*) AS BIGINT) AS results, CAST(sum(r.ok) AS BIGINT) AS successes,
       avg(r.ok) AS pass_rate, avg(t.rate) AS expected_rate
FROM r JOIN t ON t.task = r.task GROUP BY r.checking_peer
