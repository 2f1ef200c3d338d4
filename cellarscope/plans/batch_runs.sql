-- Each batch at every scheduled run since its start.
SELECT b.*, make_timestamptz(hour * 3600000000) AS run_at
FROM batches b,
     unnest(generate_series(epoch_us(b.start_date) // 3600000000,
                            epoch_us({{as_of}}) // 3600000000)) AS hours(hour)
WHERE hour % 24 IN (1, 5, 9, 13) AND hour * 3600000000 >= epoch_us(b.start_date)
