WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest FROM pages
), grouped AS (
    SELECT *, min(page_id) OVER (PARTITION BY digest) AS first_id, unhex(digest)::BIT::VARCHAR AS bits FROM payloads
)
SELECT page_id,
       payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INTEGER + 1]
               FOR place IN range(1, 160, 5)],
           ''
       ) AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM grouped
