-- Pairs whose stored points differ from those rebuilt from finished reviews.
WITH stored AS (SELECT checking_peer, checked_peer, sum(points_amount) AS s
                FROM transferred_points GROUP BY 1, 2),
derived AS (SELECT p.checking_peer, c.peer AS checked_peer, count(*) AS d
            FROM p2p p JOIN checks c ON c.id = p.check_id WHERE p.state <> 'Start' GROUP BY 1, 2)
SELECT coalesce(s.checking_peer, d.checking_peer) AS checking_peer,
       coalesce(s.checked_peer, d.checked_peer) AS checked_peer,
       CAST(s.s AS BIGINT) AS stored, CAST(d.d AS BIGINT) AS derived
FROM stored s FULL JOIN derived d
  ON s.checking_peer = d.checking_peer AND s.checked_peer = d.checked_peer
WHERE s.s IS DISTINCT FROM d.d
