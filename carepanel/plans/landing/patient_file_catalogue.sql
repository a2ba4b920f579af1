-- uses: page_links, calendar_months
WITH links AS (
    SELECT *, regexp_extract(target, '[^/]*$') AS segment, regexp_extract(link_text, '[A-Z].*') AS title
    FROM page_links
), candidates AS (
    SELECT *, coalesce((SELECT arg_min(abbreviation, strpos(title, abbreviation))
                        FROM calendar_months WHERE contains(title, abbreviation)), 'NA')
              || '-' || coalesce(regexp_extract_all(title, '\d{4}')[1], 'NA') AS period
    FROM links
    WHERE page_url IN (SELECT target FROM links
                       WHERE kind = 'patients_index' AND regexp_matches(segment, '-\d{4}')
                         AND regexp_matches(segment, '(?i)january|april|july|october'))
      AND regexp_matches(target, '(zip|csv)$') AND NOT regexp_matches(segment, 'lsoa|males|tall')
      AND regexp_matches(title, 'ICB|CCG')
)
SELECT DISTINCT publisher, period, target AS url, period || ' ' || segment AS file_name
FROM candidates
QUALIFY count(*) OVER (PARTITION BY publisher, period) = 1 OR contains(title, 'Single')
