WITH x AS (SELECT 1)
SELECT activity_id, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT _seq) AS BIGINT) AS arrivals FROM activity_log GROUP BY activity_id HAVING count(*) > 1
