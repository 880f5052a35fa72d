-- Ranked catalog rows from listing responses whose data is an array; rank is the 1-based position.
WITH responses AS (
    SELECT seq, observed_at, json_extract(body, '$.data') AS data
    FROM catalog_payloads
    WHERE json_valid(body)
), positions AS (
    SELECT seq, observed_at, data, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos
    FROM responses
    WHERE json_type(data) = 'ARRAY'
), elements AS (
    SELECT seq, observed_at, pos, json_extract(data, '$[' || pos || ']') AS element FROM positions
)
SELECT
    seq,
    observed_at,
    CAST(pos + 1 AS INTEGER) AS rank,
    CAST(json_extract(element, '$.id') AS BIGINT) AS asset_id,
    json_extract_string(element, '$.symbol') AS symbol,
    json_extract_string(element, '$.name') AS name
FROM elements
