-- The gap of every simultaneous pair.
SELECT batch_id, pill_time, controller_time, gap_c FROM {{simultaneous_pairs}}
