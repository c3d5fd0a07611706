-- The UTC instant of each distinct `text` of `time_texts` that is an ISO time.
SELECT text,
       try_cast(parts.day || ' ' || if(parts.clock = '', '00:00', parts.clock)
                || if(parts.seconds = '', ':00', left(parts.seconds, 10)) AS TIMESTAMP)
       - if(parts.sign = '-', -1, 1)
       * to_minutes(coalesce(try_cast(parts.hours AS INTEGER) * 60 + try_cast(parts.minutes AS INTEGER), 0)) AS instant
FROM (
    SELECT DISTINCT text,
           regexp_extract(
               text,
               '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?'
               || '(?:Z|([+-])([01]\d|2[0-3]):?([0-5]\d))?)?$',
               ['day', 'clock', 'seconds', 'sign', 'hours', 'minutes']
           ) AS parts
    FROM time_texts
    WHERE text NOT LIKE '0000%'
)
