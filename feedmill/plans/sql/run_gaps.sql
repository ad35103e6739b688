WITH started AS (
  SELECT DISTINCT procedure_name, epoch_us(run_timestamp) // 300000000 AS slot
  FROM run_log WHERE status = 'STARTED'),
clock AS (SELECT epoch_us(TIMESTAMP '2024-06-01 00:00:00') // 300000000 - 1 AS final),
slots AS (
  SELECT procedure_name, unnest(range(min(slot), final + 1)) AS slot, final
  FROM started, clock GROUP BY procedure_name, final),
missed AS (
  SELECT *, slot - row_number() OVER (PARTITION BY procedure_name ORDER BY slot) AS series
  FROM slots ANTI JOIN started USING (procedure_name, slot))
SELECT procedure_name, make_timestamp(min(slot) * 300000000) AS first_slot,
       make_timestamp(max(slot) * 300000000) AS last_slot, count(*) AS missed_slots,
       max(slot) = final AS still_stopped
FROM missed GROUP BY procedure_name, series, final
