WITH masked AS (
    SELECT
        *,
        regexp_extract_all(name, '[^ \t\n\v\f\r]+') AS words,
        CASE
            WHEN name IS NULL THEN ''
            WHEN len(words) = 0 THEN name
            WHEN len(words) = 1 THEN words[1]
            ELSE words[1] || ' ' || chr(unicode(words[2])) || '.'
        END AS nome
    FROM users
)
SELECT id AS user_id, nome FROM masked
