-- The declared columns of the ten school tables.
SELECT table_name, column_name, CAST(position AS INTEGER) AS position, data_type, nullable
FROM (VALUES
  ('peers', 'nickname', 1, 'string', false),
  ('peers', 'birthday', 2, 'date', false),
  ('tasks', 'title', 1, 'string', false),
  ('tasks', 'parent_task', 2, 'string', true),
  ('tasks', 'max_xp', 3, 'int', false),
  ('checks', 'id', 1, 'bigint', false),
  ('checks', 'peer', 2, 'string', false),
  ('checks', 'task', 3, 'string', false),
  ('checks', 'date', 4, 'date', false),
  ('p2p', 'id', 1, 'bigint', false),
  ('p2p', 'check_id', 2, 'bigint', false),
  ('p2p', 'checking_peer', 3, 'string', false),
  ('p2p', 'state', 4, 'string', false),
  ('p2p', 'time', 5, 'bigint', false),
  ('verter', 'id', 1, 'bigint', false),
  ('verter', 'check_id', 2, 'bigint', false),
  ('verter', 'state', 3, 'string', false),
  ('verter', 'time', 4, 'bigint', false),
  ('transferred_points', 'id', 1, 'bigint', false),
  ('transferred_points', 'checking_peer', 2, 'string', false),
  ('transferred_points', 'checked_peer', 3, 'string', false),
  ('transferred_points', 'points_amount', 4, 'int', false),
  ('friends', 'id', 1, 'bigint', false),
  ('friends', 'peer_1', 2, 'string', false),
  ('friends', 'peer_2', 3, 'string', false),
  ('recommendations', 'id', 1, 'bigint', false),
  ('recommendations', 'peer', 2, 'string', false),
  ('recommendations', 'recommended_peer', 3, 'string', false),
  ('xp', 'id', 1, 'bigint', false),
  ('xp', 'check_id', 2, 'bigint', false),
  ('xp', 'xp_amount', 3, 'int', false),
  ('time_tracking', 'id', 1, 'bigint', false),
  ('time_tracking', 'peer', 2, 'string', false),
  ('time_tracking', 'date', 3, 'date', false),
  ('time_tracking', 'time', 4, 'bigint', false),
  ('time_tracking', 'state', 5, 'int', false)
) AS t(table_name, column_name, position, data_type, nullable)
