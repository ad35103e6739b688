SELECT count(*) FILTER (WHERE sync_ind IN ('N', 'P')) AS pending_documents,
       count(*) FILTER (WHERE sync_ind = 'P') AS claimed_documents,
       count(*) FILTER (WHERE sync_ind IN ('N', 'P')) > 0 AS has_work
FROM raw_docs
