WITH {{change_log}},
dated AS (
    SELECT workorder_id, place, live, amount,
           CASE WHEN op IS NULL THEN DATE '-infinity' ELSE landed_at::DATE END AS landed_on
    FROM log
),
days AS (SELECT DISTINCT landed_at::DATE AS batch_day FROM workorder_changes),
-- Each key's state is worked out afresh for every day.
states AS (
    SELECT batch_day, workorder_id,
           arg_max(live, place) AS is_live,
           arg_max_null(amount, place) AS last_amount,
           coalesce(arg_max(live, place) FILTER (landed_on < batch_day), false) AS was_live,
           bool_or(landed_on = batch_day) AS touched,
           arg_max(landed_on, place) = batch_day AS applied
    FROM days JOIN dated ON landed_on <= batch_day
    GROUP BY batch_day, workorder_id
)
SELECT batch_day,
       count(*) FILTER (applied AND is_live AND NOT was_live) AS inserted,
       count(*) FILTER (applied AND is_live AND was_live) AS replaced,
       count(*) FILTER (applied AND NOT is_live AND was_live) AS deleted,
       count(*) FILTER (applied AND NOT is_live AND NOT was_live) AS ignored,
       count(*) FILTER (touched AND NOT applied) AS stale,
       count(*) FILTER (is_live) AS live_rows,
       coalesce(sum(last_amount) FILTER (is_live), 0) AS live_amount
FROM states
GROUP BY batch_day
