WITH ca AS (
  SELECT activity_id, lead_id, activity_type, primary_attribute_value, "timestamp" AS activity_ts, metadata, _seq
  FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY _seq DESC) AS rn
        FROM activity_log WHERE activity_type IS NOT NULL AND primary_attribute_value IS NOT NULL) t
  WHERE rn = 1)
SELECT * FROM ca
