-- uses: period_labels, calendar_months
WITH covers AS (
    SELECT file_id, first(period ORDER BY row_no) AS period
    FROM period_labels
    WHERE sheet_no = 1 AND row_no BETWEEN 1 AND 20
    GROUP BY file_id
), named AS (
    SELECT *, regexp_extract(file_name, '[A-Za-z]{3}\d\d') AS stamp,
           [word FOR word IN ['Adjusted', 'NonAdmitted', 'Admitted'] IF contains(file_name, word)][1] AS kind
    FROM landed_files LEFT JOIN covers USING (file_id)
    WHERE folder = 'referrals'
), keyed AS (
    SELECT named.*, month,
           CASE WHEN month IS NOT NULL THEN if(stamp = '', period[-4:], '20' || stamp[4:])::INT END AS year
    FROM named
    LEFT JOIN calendar_months ON if(stamp = '', regexp_full_match(period, name || ' \d{4}'), stamp[:3] = abbreviation)
), compared AS (
    SELECT *, bool_or(kind = 'Adjusted') OVER (PARTITION BY publisher, year, month) AS has_adjusted,
           bool_or(kind = 'Admitted') OVER (PARTITION BY publisher, year, month) AS has_admitted,
           row_number() OVER (PARTITION BY publisher, year, month, kind ORDER BY landed_at DESC, file_id DESC) AS age
    FROM keyed
)
SELECT file_id, publisher, year, month, kind,
       CASE WHEN month IS NULL OR kind IS NULL THEN 'unkeyed'
            WHEN age > 1 THEN 'replaced'
            WHEN kind = 'Admitted' AND has_adjusted THEN 'superseded'
            ELSE 'used' END AS status,
       CASE WHEN status != 'used' THEN NULL
            WHEN kind = 'NonAdmitted' THEN 'not admitted'
            WHEN has_admitted THEN 'admitted'
            ELSE 'admitted - adjusted' END AS admission_type
FROM compared
