WITH lraw AS (
  SELECT _seq, op, source_ts_ms, after,
         CASE WHEN json_valid(after) THEN after END AS a,
         CASE WHEN json_valid(before) THEN before END AS b
  FROM (SELECT DISTINCT ON (_seq) * FROM lead_changes) d),
lv0 AS (
  SELECT _seq, op, source_ts_ms, a, b, CASE WHEN after IS NOT NULL THEN a ELSE b END AS img,
         CASE WHEN coalesce(json_type(a, '$.m_id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN CASE json_type(a, '$.m_id') WHEN 'VARCHAR' THEN try_cast(nullif(regexp_extract(json_extract_string(a, '$.m_id'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) WHEN 'BIGINT' THEN try_cast(json_extract_string(a, '$.m_id') AS BIGINT) WHEN 'UBIGINT' THEN try_cast(json_extract_string(a, '$.m_id') AS BIGINT) WHEN 'HUGEINT' THEN try_cast(json_extract_string(a, '$.m_id') AS BIGINT) WHEN 'DOUBLE' THEN CASE WHEN try_cast(json_extract_string(a, '$.m_id') AS DOUBLE) = floor(try_cast(json_extract_string(a, '$.m_id') AS DOUBLE)) THEN try_cast(try_cast(json_extract_string(a, '$.m_id') AS DOUBLE) AS BIGINT) END END WHEN coalesce(json_type(b, '$.m_id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN CASE json_type(b, '$.m_id') WHEN 'VARCHAR' THEN try_cast(nullif(regexp_extract(json_extract_string(b, '$.m_id'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) WHEN 'BIGINT' THEN try_cast(json_extract_string(b, '$.m_id') AS BIGINT) WHEN 'UBIGINT' THEN try_cast(json_extract_string(b, '$.m_id') AS BIGINT) WHEN 'HUGEINT' THEN try_cast(json_extract_string(b, '$.m_id') AS BIGINT) WHEN 'DOUBLE' THEN CASE WHEN try_cast(json_extract_string(b, '$.m_id') AS DOUBLE) = floor(try_cast(json_extract_string(b, '$.m_id') AS DOUBLE)) THEN try_cast(try_cast(json_extract_string(b, '$.m_id') AS DOUBLE) AS BIGINT) END END ELSE 0 END AS m_id,
         coalesce(CASE WHEN coalesce(json_type(a, '$.email') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(a, '$.email') END, CASE WHEN coalesce(json_type(b, '$.email') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(b, '$.email') END, '') AS email,
         coalesce(CASE WHEN coalesce(json_type(a, '$.first_name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(a, '$.first_name') END, CASE WHEN coalesce(json_type(b, '$.first_name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(b, '$.first_name') END, '') AS first_name,
         coalesce(CASE WHEN coalesce(json_type(a, '$.last_name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(a, '$.last_name') END, CASE WHEN coalesce(json_type(b, '$.last_name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(b, '$.last_name') END, '') AS last_name,
         CASE WHEN coalesce(json_type(a, '$.lead_score') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN CASE json_type(a, '$.lead_score') WHEN 'VARCHAR' THEN try_cast(nullif(regexp_extract(json_extract_string(a, '$.lead_score'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) WHEN 'BIGINT' THEN try_cast(json_extract_string(a, '$.lead_score') AS INTEGER) WHEN 'UBIGINT' THEN try_cast(json_extract_string(a, '$.lead_score') AS INTEGER) WHEN 'HUGEINT' THEN try_cast(json_extract_string(a, '$.lead_score') AS INTEGER) WHEN 'DOUBLE' THEN CASE WHEN try_cast(json_extract_string(a, '$.lead_score') AS DOUBLE) = floor(try_cast(json_extract_string(a, '$.lead_score') AS DOUBLE)) THEN try_cast(try_cast(json_extract_string(a, '$.lead_score') AS DOUBLE) AS INTEGER) END END WHEN coalesce(json_type(b, '$.lead_score') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN CASE json_type(b, '$.lead_score') WHEN 'VARCHAR' THEN try_cast(nullif(regexp_extract(json_extract_string(b, '$.lead_score'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) WHEN 'BIGINT' THEN try_cast(json_extract_string(b, '$.lead_score') AS INTEGER) WHEN 'UBIGINT' THEN try_cast(json_extract_string(b, '$.lead_score') AS INTEGER) WHEN 'HUGEINT' THEN try_cast(json_extract_string(b, '$.lead_score') AS INTEGER) WHEN 'DOUBLE' THEN CASE WHEN try_cast(json_extract_string(b, '$.lead_score') AS DOUBLE) = floor(try_cast(json_extract_string(b, '$.lead_score') AS DOUBLE)) THEN try_cast(try_cast(json_extract_string(b, '$.lead_score') AS DOUBLE) AS INTEGER) END END ELSE 0 END AS lead_score,
         coalesce(CASE WHEN coalesce(json_type(a, '$.status') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(a, '$.status') END, CASE WHEN coalesce(json_type(b, '$.status') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(b, '$.status') END, '') AS status,
         coalesce(CASE WHEN coalesce(json_type(a, '$.created_at') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(a, '$.created_at') END, CASE WHEN coalesce(json_type(b, '$.created_at') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(b, '$.created_at') END) AS created_text
  FROM lraw),
lv AS (
  SELECT _seq, m_id, email, first_name, last_name, lead_score, status,
         MAP {'company': coalesce(CASE WHEN coalesce(json_type(img, '$.attributes.company') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(img, '$.attributes.company') END, ''), 'job_title': coalesce(CASE WHEN coalesce(json_type(img, '$.attributes.job_title') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(img, '$.attributes.job_title') END, ''), 'industry': coalesce(CASE WHEN coalesce(json_type(img, '$.attributes.industry') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(img, '$.attributes.industry') END, ''), 'region': coalesce(CASE WHEN coalesce(json_type(img, '$.attributes.region') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(img, '$.attributes.region') END, '')} AS attributes,
         coalesce(CASE WHEN regexp_full_match(created_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
                       THEN timezone('UTC', try_strptime(created_text, '%Y-%m-%d %H:%M:%S.%g')) END,
                  TIMESTAMPTZ '1970-01-01 00:00:00+00') AS created_at,
         op, source_ts_ms,
         (m_id IS NOT NULL AND lead_score IS NOT NULL AND strpos(email, '@') > 0
          AND lead_score BETWEEN 0 AND 100 AND trim(status) <> '') AS valid
  FROM lv0),
lh AS (
  SELECT _seq, m_id, valid_from, lead(valid_from) OVER (PARTITION BY m_id ORDER BY source_ts_ms NULLS FIRST) AS valid_to,
         op, email, first_name, last_name, lead_score, status, attributes, created_at, valid
  FROM (SELECT *, timezone('UTC', make_timestamp(source_ts_ms * 1000)) AS valid_from,
               row_number() OVER (PARTITION BY m_id, source_ts_ms ORDER BY _seq DESC) AS rn
        FROM lv WHERE m_id IS NOT NULL) t WHERE rn = 1),
changed AS (
  SELECT m_id, valid_from, status, lag(status) OVER (PARTITION BY m_id ORDER BY valid_from NULLS FIRST) AS before FROM lh WHERE valid),
stage AS (
  SELECT m_id, status AS from_status, lead(status) OVER o AS to_status, epoch_ms(lead(valid_from) OVER o) - epoch_ms(valid_from) AS ms
  FROM changed WHERE before IS DISTINCT FROM status WINDOW o AS (PARTITION BY m_id ORDER BY valid_from NULLS FIRST))
SELECT from_status, to_status, count(*) AS nb_moves, count(DISTINCT m_id) AS nb_leads, median(ms) / 3600000 AS median_hours
FROM stage WHERE to_status IS NOT NULL GROUP BY from_status, to_status
