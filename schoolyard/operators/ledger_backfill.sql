-- Finished reviews counted per (reviewer, reviewed peer), numbered in pair order.
SELECT CAST(row_number() OVER (ORDER BY checking_peer, checked_peer) AS BIGINT) AS id,
       checking_peer, checked_peer, CAST(n AS INTEGER) AS points_amount
FROM (SELECT p.checking_peer, c.peer AS checked_peer, count(*) AS n
      FROM p2p p JOIN checks c ON c.id = p.check_id
      WHERE p.state <> 'Start'
      GROUP BY p.checking_peer, c.peer) t
