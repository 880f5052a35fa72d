-- One logo row per info response and numeric asset key of its data object; copies of a response count once.
WITH responses AS (
    SELECT seq, observed_at, json_extract(body, '$.data') AS data
    FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy_no FROM info_payloads)
    WHERE copy_no = 1 AND json_valid(body)
), entries AS (
    SELECT seq, observed_at, data, unnest(json_keys(data)) AS asset_key
    FROM responses
    WHERE json_type(data) = 'OBJECT'
)
SELECT
    seq,
    observed_at,
    CAST(asset_key AS BIGINT) AS asset_id,
    json_extract_string(json_extract(data, '$."' || asset_key || '"'), '$.logo') AS logo
FROM entries
WHERE regexp_full_match(asset_key, '[0-9]{1,18}')
