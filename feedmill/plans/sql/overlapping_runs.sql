WITH {RECORDS}, {CLEAN_RUN}
SELECT * FROM posts_after
