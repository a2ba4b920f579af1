-- uses: latest_responses
-- Covers closed elements and the five characters that HTML writers escape.
WITH bodies AS (
    SELECT url, regexp_extract(regexp_replace(body, '(?s)<!--.*?-->', '', 'g'), '(?is)<tbody.*?</tbody>') AS markup
    FROM latest_responses
    WHERE kind = 'area_list'
), table_rows AS (
    SELECT url, generate_subscripts(found, 1) AS row_no, unnest(found) AS markup
    FROM (SELECT url, regexp_extract_all(markup, '(?is)<tr.*?</tr>') AS found FROM bodies)
), texts AS (
    SELECT *, [nullif(regexp_replace(cell, '<[^>]*>', '', 'g')
                   .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#x27;', '''')
                   .replace('&amp;', '&').regexp_replace('^\s+|\s+$', '', 'g'), '')
               FOR cell IN regexp_extract_all(markup, '(?is)<t[dh].*?</t[dh]>')] AS cells
    FROM table_rows
)
SELECT url, row_no::INT AS row_no,
       cells[1] AS ccg_code, cells[2] AS ccg_name, cells[3] AS icb_code, cells[4] AS icb_name
FROM texts
