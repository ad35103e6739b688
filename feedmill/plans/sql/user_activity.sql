WITH {ACTIVITY}
SELECT * FROM activity WHERE process_ts IS NOT NULL
