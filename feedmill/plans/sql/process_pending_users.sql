WITH {RECORDS}, {CLEAN_RUN}
SELECT * FROM users_after
