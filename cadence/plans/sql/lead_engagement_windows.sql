WITH ca AS (
  SELECT activity_id, lead_id, activity_type, primary_attribute_value, "timestamp" AS activity_ts, metadata, _seq
  FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY _seq DESC) AS rn
        FROM activity_log WHERE activity_type IS NOT NULL AND primary_attribute_value IS NOT NULL) t
  WHERE rn = 1)
SELECT lead_id, timezone('UTC', make_timestamp(CAST(floor(epoch_us(activity_ts) / 14400000000) AS BIGINT) * 14400000000)) AS window_start, timezone('UTC', make_timestamp(CAST(floor(epoch_us(activity_ts) / 14400000000) AS BIGINT) * 14400000000)) + INTERVAL 14400 SECOND AS window_end, CAST(count(*) AS BIGINT) AS nb_activities, CAST(count(*) FILTER (WHERE activity_type IN ('Fill Out Form', 'Click Sales Email')) AS BIGINT) AS nb_high_intent FROM ca GROUP BY ALL
