-- uses: page_links, calendar_months
SELECT DISTINCT listed.publisher, split_part(listed.kind, '_', 1) AS source, file.target AS url,
       regexp_extract(file.target, '[^/]*$') AS file_name
FROM page_links AS listed
JOIN page_links AS file ON file.page_url = listed.target
WHERE EXISTS (SELECT 1 FROM calendar_months WHERE contains(listed.href, lower(name)))
  AND CASE listed.kind
      WHEN 'absence_index' THEN NOT regexp_matches(listed.href, '201[4-9]|202[01]|january-2022|february-2022')
          AND file.target LIKE '%csv'
          AND NOT regexp_matches(file.target, '(?i)benchmarking|reason|COVID|ESR_ABSENCE_CSV_NHSE')
      WHEN 'workforce_index' THEN file.target LIKE '%xlsx'
          AND contains(lower(file.target), 'england%20and%20organisation')
      END
