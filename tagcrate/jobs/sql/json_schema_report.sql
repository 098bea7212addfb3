WITH RECURSIVE visited AS (
    SELECT line_id, NULL::VARCHAR AS path, document AS node FROM (${json_documents})
    UNION ALL
    SELECT line_id,
           CASE WHEN json_type(node) = 'ARRAY' THEN visited.path || '[]'
                ELSE concat_ws('.', visited.path, child.key) END,
           coalesce(child.value, 'null'::JSON)
    FROM visited, LATERAL json_each(node) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
            ELSE replace(lower(json_type(node)), 'varchar', 'string') END AS json_type,
       count(*) AS occurrences, count(DISTINCT line_id) AS documents
FROM visited WHERE path IS NOT NULL GROUP BY 1, 2
