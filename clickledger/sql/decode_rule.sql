-- The activity decode rule over a relation ``src`` with a row id ``rid``, the
-- text ``t`` to decode and any carried columns.  Output: the carried columns,
-- ``reason`` and the nine wire fields (null unless accepted).
-- Text after the first JSON object is ignored; a repeated key takes its last value.
staged AS (
    SELECT *, ltrim(t, E' \t\r\n') AS s FROM src
),
parsed AS (
    SELECT *,
           coalesce(try_cast(s AS JSON), try_cast(regexp_extract(s, '^(.*\})[^}]*$', 1) AS JSON)) AS j,
           coalesce(try_cast(replace(s, '''', '"') AS JSON),
                    try_cast(regexp_extract(replace(s, '''', '"'), '^(.*\})[^}]*$', 1) AS JSON)) AS jq
    FROM staged
),
classified AS (
    SELECT *,
           CASE
               WHEN t IS NULL OR regexp_full_match(t, E'[ \t\r\n]*') THEN 'empty'
               WHEN j IS NULL AND jq IS NOT NULL AND json_type(jq) = 'OBJECT' THEN 'bad_type'
               WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_object'
           END AS pre_reason
    FROM parsed
),
members AS (
    SELECT c.rid, e.key, e.id, e.type, e.atom, CAST(e.value AS VARCHAR) AS vtext,
           json_extract_string(e.value, '$') AS stext
    FROM classified c, json_each(c.j) e
    WHERE c.pre_reason IS NULL
),
checked AS (
    SELECT rid,
           bool_or(key IN ('timeStamp', 'productId', 'userId', 'retailPrice', 'productDiscountPct',
                           'cartDiscountPct', 'actionCode', 'marginPct')
                   AND type <> 'NULL'
                   AND (type NOT IN ('UBIGINT', 'BIGINT')
                        OR (key = 'timeStamp' AND TRY_CAST(atom AS HUGEINT) NOT BETWEEN -9223372036854775808 AND 9223372036854775807)
                        OR (key <> 'timeStamp' AND TRY_CAST(atom AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647))) AS bad,
           bool_or(key = 'referrer') AS has_referrer,
           arg_max(CASE WHEN type = 'NULL' THEN NULL ELSE TRY_CAST(atom AS HUGEINT) END, id) FILTER (WHERE key = 'timeStamp') AS ts,
           arg_max(CASE WHEN type = 'NULL' THEN NULL ELSE TRY_CAST(atom AS HUGEINT) END, id) FILTER (WHERE key = 'productId') AS pid,
           arg_max(CASE WHEN type = 'NULL' THEN NULL ELSE TRY_CAST(atom AS HUGEINT) END, id) FILTER (WHERE key = 'userId') AS uid,
           arg_max(CASE WHEN type = 'NULL' THEN NULL WHEN type = 'VARCHAR' THEN stext ELSE vtext END, id) FILTER (WHERE key = 'referrer') AS ref,
           arg_max(CASE WHEN type = 'NULL' THEN NULL ELSE TRY_CAST(atom AS HUGEINT) END, id) FILTER (WHERE key = 'retailPrice') AS price,
           arg_max(CASE WHEN type = 'NULL' THEN NULL ELSE TRY_CAST(atom AS HUGEINT) END, id) FILTER (WHERE key = 'productDiscountPct') AS pdisc,
           arg_max(CASE WHEN type = 'NULL' THEN NULL ELSE TRY_CAST(atom AS HUGEINT) END, id) FILTER (WHERE key = 'cartDiscountPct') AS cdisc,
           arg_max(CASE WHEN type = 'NULL' THEN NULL ELSE TRY_CAST(atom AS HUGEINT) END, id) FILTER (WHERE key = 'actionCode') AS action,
           arg_max(CASE WHEN type = 'NULL' THEN NULL ELSE TRY_CAST(atom AS HUGEINT) END, id) FILTER (WHERE key = 'marginPct') AS margin
    FROM members
    GROUP BY rid
),
judged AS (
    SELECT c.* EXCLUDE (t, s, j, jq, pre_reason),
           CASE
               WHEN c.pre_reason IS NOT NULL THEN c.pre_reason
               WHEN k.bad THEN 'bad_type'
               WHEN k.rid IS NULL OR k.ts IS NULL OR k.pid IS NULL OR k.uid IS NULL OR k.price IS NULL
                    OR k.pdisc IS NULL OR k.cdisc IS NULL OR k.action IS NULL OR k.margin IS NULL
                    OR NOT coalesce(k.has_referrer, FALSE) THEN 'missing_field'
           END AS reason,
           k.* EXCLUDE (rid)
    FROM classified c LEFT JOIN checked k ON c.rid = k.rid
)
SELECT * EXCLUDE (bad, has_referrer, ts, pid, uid, ref, price, pdisc, cdisc, action, margin),
       CASE WHEN reason IS NULL THEN CAST(ts AS BIGINT) END AS "timeStamp",
       CASE WHEN reason IS NULL THEN CAST(pid AS INTEGER) END AS "productId",
       CASE WHEN reason IS NULL THEN CAST(uid AS INTEGER) END AS "userId",
       CASE WHEN reason IS NULL THEN ref END AS referrer,
       CASE WHEN reason IS NULL THEN CAST(price AS INTEGER) END AS "retailPrice",
       CASE WHEN reason IS NULL THEN CAST(pdisc AS INTEGER) END AS "productDiscountPct",
       CASE WHEN reason IS NULL THEN CAST(cdisc AS INTEGER) END AS "cartDiscountPct",
       CASE WHEN reason IS NULL THEN CAST(action AS INTEGER) END AS "actionCode",
       CASE WHEN reason IS NULL THEN CAST(margin AS INTEGER) END AS "marginPct"
FROM judged
