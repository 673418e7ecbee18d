-- Autotest rows on checks without any P2P Success.
SELECT v.id, v.check_id, v.state, v.time FROM verter v
WHERE NOT EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = v.check_id AND p.state = 'Success')
