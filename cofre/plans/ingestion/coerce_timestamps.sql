WITH pieces AS (
    SELECT *, regexp_extract(
        transaction_date,
        '^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?)? *$',
        ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']
    ) AS p
    FROM card_feed
),
parsed AS (
    SELECT
        *,
        coalesce(try_cast(p.hours AS INT) * 60 + try_cast(p.minutes AS INT), 0) AS zone_minutes,
        CASE WHEN p.day NOT LIKE '0000%' AND zone_minutes <= 18 * 60 THEN
            try_cast(p.day || ' ' || coalesce(nullif(p.clock, ''), '00:00:00') AS TIMESTAMP)
            + to_microseconds(rpad(p.fraction, 6, '0')::BIGINT)
            - to_minutes(CASE p.sign WHEN '-' THEN -zone_minutes ELSE zone_minutes END)
        END AS utc_time
    FROM pieces
)
SELECT
    feed_seq,
    id,
    utc_time AS transaction_date,
    parsed.transaction_date IS NOT NULL AND utc_time IS NULL AS unreadable
FROM parsed
