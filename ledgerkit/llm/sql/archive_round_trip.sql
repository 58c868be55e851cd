WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS size, sha1(coalesce(html, '')) AS digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id, size AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits)::INT]
        FOR bits IN regexp_extract_all(unhex(digest)::BIT::VARCHAR, '.{5}')], '') AS payload_digest,
    if(page_id = first_page, 'response', 'revisit') AS record_type,
    nullif(first_page, page_id) AS refers_to,
    -- The HTTP header and the last chunk take 92 bytes; any other chunk adds its size line and end.
    if(page_id != first_page, 1, 1 + (91 + size + size // 4096 * 8
        + if(size % 4096 = 0, 0, 4 + length(hex(size % 4096)))) // 16384) AS n_segments,
    NULL::VARCHAR AS problem
FROM payloads
