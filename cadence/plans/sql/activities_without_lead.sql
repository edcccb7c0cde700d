WITH ca AS (
  SELECT activity_id, lead_id, activity_type, primary_attribute_value, "timestamp" AS activity_ts, metadata, _seq
  FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY _seq DESC) AS rn
        FROM activity_log WHERE activity_type IS NOT NULL AND primary_attribute_value IS NOT NULL) t
  WHERE rn = 1),
lraw AS (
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
lnew AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY m_id ORDER BY source_ts_ms DESC NULLS LAST, _seq DESC) AS rn
                 FROM lv WHERE m_id IS NOT NULL) t WHERE rn = 1),
cl AS (
  SELECT m_id, email, first_name, last_name, lead_score, status, attributes, created_at FROM lnew WHERE valid),
praw AS (
  SELECT _seq, _rowtime, payload, CASE WHEN json_valid(payload) THEN payload END AS p
  FROM (SELECT DISTINCT ON (_seq) * FROM program_feed) d),
pv0 AS (
  SELECT _seq, _rowtime, payload, p, CASE WHEN coalesce(json_type(p, '$.program_id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(p, '$.program_id') END AS program_id, CASE WHEN coalesce(json_type(p, '$.name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(p, '$.name') END AS name, CASE WHEN coalesce(json_type(p, '$.channel') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(p, '$.channel') END AS channel, CASE WHEN coalesce(json_type(p, '$.status') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(p, '$.status') END AS status, CASE WHEN coalesce(json_type(p, '$.workspace') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT'), false) THEN json_extract_string(p, '$.workspace') END AS workspace, CASE json_type(p, '$.program_id') WHEN 'VARCHAR' THEN try_cast(nullif(regexp_extract(json_extract_string(p, '$.program_id'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) WHEN 'BIGINT' THEN try_cast(json_extract_string(p, '$.program_id') AS BIGINT) WHEN 'UBIGINT' THEN try_cast(json_extract_string(p, '$.program_id') AS BIGINT) WHEN 'HUGEINT' THEN try_cast(json_extract_string(p, '$.program_id') AS BIGINT) WHEN 'DOUBLE' THEN CASE WHEN try_cast(json_extract_string(p, '$.program_id') AS DOUBLE) = floor(try_cast(json_extract_string(p, '$.program_id') AS DOUBLE)) THEN try_cast(try_cast(json_extract_string(p, '$.program_id') AS DOUBLE) AS BIGINT) END END AS program_key FROM praw),
pv AS (
  SELECT *, CASE WHEN payload IS NULL THEN 'null_payload'
                 WHEN p IS NULL THEN 'unreadable'
                 WHEN program_key IS NULL THEN 'no_id'
                 WHEN coalesce(trim(name), '') = '' THEN 'blank_name'
                 WHEN coalesce(trim(channel), '') = '' THEN 'blank_channel'
                 WHEN coalesce(trim(status), '') = '' THEN 'blank_status'
                 WHEN status = 'Draft' THEN 'draft' END AS reason
  FROM pv0),
cp AS (
  SELECT program_key AS program_id, name, channel, status, workspace
  FROM (SELECT *, row_number() OVER (PARTITION BY program_key ORDER BY _rowtime DESC NULLS LAST, _seq DESC) AS rn
        FROM pv WHERE reason IS NULL) t WHERE rn = 1),
ref AS (
  SELECT ca.*, metadata['program_id'] AS program_text,
         try_cast(nullif(regexp_extract(metadata['program_id'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS program_id
  FROM ca),
dim AS (
  SELECT r.activity_id, r.lead_id, r.activity_type, r.primary_attribute_value, r.activity_ts,
         l.email AS lead_email, l.first_name AS lead_first_name, l.last_name AS lead_last_name,
         l.lead_score, l.status AS lead_status, r.program_id,
         p.name AS program_name, p.channel AS program_channel, p.status AS program_status
  FROM ref r JOIN cp p ON r.program_id = p.program_id AND p.status <> 'Draft'
  LEFT JOIN cl l ON r.lead_id = l.m_id)
SELECT d.activity_id, d.lead_id, d.program_id, d.lead_id IN (SELECT m_id FROM lv WHERE m_id IS NOT NULL) AS in_changes FROM dim d WHERE d.lead_id NOT IN (SELECT m_id FROM cl)
