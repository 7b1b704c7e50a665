-- Timestamp text to Korean and UTC wall-clock time: accepted only in the strict
-- ISO form with an optional 1-3 digit fraction and a Z or +HH:MM offset.
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})')
      THEN try_strptime(regexp_replace(regexp_replace("timestamp", '\.\d{1,3}', ''), 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
    END AS instant
  FROM routed
)
