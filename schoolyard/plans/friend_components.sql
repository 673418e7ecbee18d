-- Smallest nickname reachable through friendships, per peer.
WITH RECURSIVE e AS (SELECT peer_1 AS a, peer_2 AS b FROM friends
                     UNION SELECT peer_2, peer_1 FROM friends),
reach(a, b) AS (SELECT a, a FROM e
                UNION
                SELECT r.a, e.b FROM reach r JOIN e ON e.a = r.b)
SELECT a AS peer, min(b) AS component FROM reach GROUP BY a
