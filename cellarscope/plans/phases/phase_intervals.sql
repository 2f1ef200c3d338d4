-- Each unbroken run of one verdict.
WITH runs AS (
  SELECT batch_id, seq, phase, min(checked_at) AS from_at, max(checked_at) AS last_seen_at,
         arg_max_null(next_at, place) AS to_at, count(*) AS checks
  FROM (SELECT *, sum((phase IS DISTINCT FROM previous_phase)::INT)
                    OVER (PARTITION BY batch_id ORDER BY place)::INT AS seq
        FROM {{ordered_verdicts}})
  GROUP BY ALL
)
SELECT *, (epoch_us(coalesce(to_at, last_seen_at)) - epoch_us(from_at)) / 3.6e9 AS hours,
       '• ' || phase || strftime(timezone('Etc/GMT-7', from_at), ': %d/%m/%Y - ')
         || strftime(timezone('Etc/GMT-7', coalesce(to_at, last_seen_at)), '%d/%m/%Y') AS timeline_line
FROM runs
