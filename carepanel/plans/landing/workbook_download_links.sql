-- uses: page_links
SELECT DISTINCT publisher, source, url, regexp_extract(url, '[^/]*$') AS file_name
FROM (
    SELECT publisher, 'beds' AS source, target AS url
    FROM page_links
    WHERE kind = 'beds_index' AND regexp_matches(target, '(?i)xlsx?$')
    UNION ALL
    SELECT listed.publisher, 'referrals', file.target
    FROM page_links AS listed
    JOIN page_links AS file ON file.page_url = listed.target
    WHERE listed.kind = 'referrals_index' AND starts_with(listed.target, listed.page_url)
      AND regexp_matches(listed.target, '\d{4}-\d{2}') AND NOT regexp_matches(listed.target, '2011-12|2012-13')
      AND regexp_matches(file.target, 'xlsx?$') AND file.target LIKE '%Commissioner%' AND file.target LIKE '%Admitted%'
)
