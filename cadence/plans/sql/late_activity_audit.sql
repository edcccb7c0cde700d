WITH r AS (SELECT DISTINCT ON (_seq) * FROM activity_log),
w AS (SELECT *, max("timestamp") OVER (ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark FROM r),
c AS (SELECT _seq, activity_id, "timestamp", timezone('UTC', make_timestamp(CAST(floor(epoch_us("timestamp") / 14400000000) AS BIGINT) * 14400000000)) AS window_start, timezone('UTC', make_timestamp(CAST(floor(epoch_us("timestamp") / 14400000000) AS BIGINT) * 14400000000)) + INTERVAL 14400 SECOND AS window_end, watermark FROM w WHERE activity_type IS NOT NULL AND primary_attribute_value IS NOT NULL AND try_cast(nullif(regexp_extract(metadata['program_id'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NOT NULL)
SELECT * FROM c WHERE window_end <= watermark
