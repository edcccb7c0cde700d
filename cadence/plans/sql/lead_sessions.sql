WITH ca AS (
  SELECT activity_id, lead_id, activity_type, primary_attribute_value, "timestamp" AS activity_ts, metadata, _seq
  FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY _seq DESC) AS rn
        FROM activity_log WHERE activity_type IS NOT NULL AND primary_attribute_value IS NOT NULL) t
  WHERE rn = 1),
marked AS (
  SELECT *, coalesce(activity_ts - lag(activity_ts) OVER o > INTERVAL 30 MINUTE, true) AS fresh
  FROM ca WINDOW o AS (PARTITION BY lead_id ORDER BY activity_ts, activity_id)),
numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY lead_id ORDER BY activity_ts, activity_id) AS session FROM marked)
SELECT lead_id, min(activity_ts) AS session_start, max(activity_ts) AS session_end, count(*) AS nb_activities,
       count(*) FILTER (WHERE activity_type IN ('Fill Out Form', 'Click Sales Email')) AS nb_high_intent,
       first(primary_attribute_value ORDER BY activity_ts, activity_id) AS entry_asset
FROM numbered GROUP BY lead_id, session
