-- Covers closed anchors and the five characters that HTML writers escape.
WITH pages AS (
    SELECT * FROM web_responses
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
), anchor_lists AS (
    SELECT url, publisher, kind,
           regexp_extract_all(regexp_replace(body, '(?s)<!--.*?-->', '', 'g'), '(?is)<a(\s[^>]*)?>.*?</a>') AS anchors
    FROM pages
    WHERE kind IN ('release', 'area_list') OR ends_with(kind, '_index')
), anchors AS (
    SELECT url, publisher, kind, generate_subscripts(anchors, 1) AS link_no, unnest(anchors) AS anchor
    FROM anchor_lists
), encoded AS (
    SELECT *, [trim(regexp_extract_all(anchor, '(?i)^<a[^>]*?\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1)[1], '"'''),
               regexp_replace(anchor, '<[^>]*>', '', 'g')] AS parts
    FROM anchors
), decoded AS (
    SELECT *, [part.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#x27;', '''')
                   .replace('&amp;', '&') FOR part IN parts] AS texts
    FROM encoded
)
SELECT url AS page_url, publisher, kind, link_no::INT AS link_no, texts[1] AS href,
       CASE WHEN regexp_matches(href, '^/([^/]|$)') THEN regexp_extract(url, '^\w+://[^/?#]*') || href ELSE href END
           AS target,
       texts[2] AS link_text
FROM decoded
