-- Each batch at its start and every 24 hours after it.
SELECT b.*, make_timestamptz(step) AS cutoff
FROM batches b,
     unnest(generate_series(epoch_us(b.start_date), epoch_us({{as_of}}), 86400000000)) AS steps(step)
