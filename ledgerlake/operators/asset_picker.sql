-- The asset picker: top_assets of the newest snapshot that has rows.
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
), catalog AS (
SELECT
    seq,
    observed_at,
    CAST(pos + 1 AS INTEGER) AS rank,
    CAST(json_extract(element, '$.id') AS BIGINT) AS asset_id,
    json_extract_string(element, '$.symbol') AS symbol,
    json_extract_string(element, '$.name') AS name
FROM elements
), newest AS (
    SELECT seq FROM catalog ORDER BY observed_at DESC, seq DESC LIMIT 1
)
SELECT rank, asset_id, symbol, name,
    CAST(row_number() OVER (ORDER BY name ASC NULLS LAST, rank) AS INTEGER) AS sort_pos
FROM catalog
WHERE rank <= 200 AND seq = (SELECT seq FROM newest)
