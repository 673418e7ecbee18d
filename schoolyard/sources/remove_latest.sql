-- Every p2p row except the one with the largest id.
SELECT id, check_id, checking_peer, state, time FROM p2p WHERE id <> (SELECT max(id) FROM p2p)
