SELECT id, filename, insert_ts,
       (epoch_us(TIMESTAMP '2024-06-01 00:00:00') - epoch_us(insert_ts)) / 3600000000.0 AS age_hours
FROM raw_docs WHERE sync_ind = 'P'
