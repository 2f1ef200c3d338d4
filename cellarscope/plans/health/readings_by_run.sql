-- Each reading with the first scheduled run at or after it.
SELECT *, make_timestamptz(list_min([
         run FOR run IN [epoch_us(time_utc) // 86400000000 * 86400000000 + hour * 3600000000
                         FOR hour IN [1, 5, 9, 13, 25]]
         IF run >= epoch_us(time_utc)])) AS run_at
FROM {{device_readings}}
