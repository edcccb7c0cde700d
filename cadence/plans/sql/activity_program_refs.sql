WITH ca AS (
  SELECT activity_id, lead_id, activity_type, primary_attribute_value, "timestamp" AS activity_ts, metadata, _seq
  FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY _seq DESC) AS rn
        FROM activity_log WHERE activity_type IS NOT NULL AND primary_attribute_value IS NOT NULL) t
  WHERE rn = 1),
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
  FROM ca)
SELECT r.activity_id, r.program_text, r.program_id, CASE WHEN r.program_text IS NULL THEN 'missing' WHEN r.program_id IS NULL THEN 'not_integer' WHEN p.program_id IS NULL THEN 'no_program' ELSE 'ok' END AS status FROM ref r LEFT JOIN cp p ON r.program_id = p.program_id
