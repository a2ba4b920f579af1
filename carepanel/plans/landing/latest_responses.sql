-- The latest response of each kind and url, and its body as JSON if it is valid.
SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
FROM web_responses
QUALIFY row_number() OVER (PARTITION BY kind, url ORDER BY fetched_at DESC, response_id DESC) = 1
