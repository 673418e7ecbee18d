-- Pairs of distinct peers who reviewed each other.
WITH r AS (SELECT p.checking_peer AS x, c.peer AS y, count(*) AS n
           FROM p2p p JOIN checks c ON c.id = p.check_id
           WHERE p.state = 'Start' AND p.checking_peer <> c.peer GROUP BY 1, 2)
SELECT a.x AS peer_a, a.y AS peer_b, CAST(a.n AS BIGINT) AS a_reviews_b, CAST(b.n AS BIGINT) AS b_reviews_a
FROM r a JOIN r b ON a.x = b.y AND a.y = b.x
WHERE a.x < a.y
