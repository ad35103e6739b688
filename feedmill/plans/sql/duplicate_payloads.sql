SELECT min(id) AS first_id, count(*) AS copies, list(id ORDER BY id) AS ids,
       list(filename ORDER BY id) AS filenames
FROM raw_docs GROUP BY json_file HAVING count(*) >= 2
