-- +1 to the reviewer and -1 to the reviewed peer per finished review row.
SELECT peer, CAST(sum(d) AS BIGINT) AS points_change
FROM (SELECT p.checking_peer AS peer, 1 AS d FROM p2p p JOIN checks c ON c.id = p.check_id WHERE p.state <> 'Start'
      UNION ALL
      SELECT c.peer AS peer, -1 AS d FROM p2p p JOIN checks c ON c.id = p.check_id WHERE p.state <> 'Start') t
GROUP BY peer
ORDER BY points_change DESC, peer
