-- Per-subscriber call summary over the valid call rows registered as the
-- view `valid_calls`: counts by direction and call type, and summed call
-- seconds (negative terms included).
SELECT
  id,
  count(*)                    AS cnt,
  count_if(in_out = 1)        AS call_in,
  count_if(in_out = 0)        AS call_out,
  count_if(call_type = 1)     AS local,
  count_if(call_type = 2)     AS in_province,
  count_if(call_type = 3)     AS by_province,
  count_if(call_type = 4)     AS gat,
  count_if(call_type = 5)     AS international,
  sum(end_s - start_s)        AS total_seconds
FROM valid_calls
GROUP BY id
