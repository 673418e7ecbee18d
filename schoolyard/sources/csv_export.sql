-- Reading the export back gives the given time_tracking.
SELECT id, peer, date, time, state FROM time_tracking
