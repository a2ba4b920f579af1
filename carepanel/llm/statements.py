"""Reference DuckDB SQL that the tests use to validate the queries whose results can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

from carepanel.llm.quality_rules import STOP_WORDS
from carepanel.llm.queries import SITE_RULES
from carepanel.llm.url_rules import DEFAULT_BLOCK_PATTERNS, DEFAULT_ALLOW_PATTERNS

RULE_VERDICTS_SQL = rf"""
WITH split AS (
    SELECT doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(coalesce(text, ''), '[^\P{{L}}\p{{Latin}}]')) AS foreign_letters
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words,
        coalesce(list_sum(list_transform(words, lambda w: length(w))), 0)::BIGINT AS word_chars,
        n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        nullif(n_words, 0) AS per_word, nullif(len(lines), 0) AS per_line, foreign_letters,
        len(list_filter(words, lambda w: list_contains({STOP_WORDS}, lower(w)))) AS stop_words,
        len(list_filter(lines, lambda l: regexp_matches(l, '^[[:space:]]*[-*•‣◦][[:space:]]'))) AS bullets,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[[:space:]]*$'))) AS ellipses
    FROM split LEFT JOIN repeated USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN word_chars / per_word NOT BETWEEN 2.5 AND 12 THEN 'word_length' END,
        CASE WHEN n_symbols / per_word > 0.1 THEN 'symbols' END,
        CASE WHEN n_words >= 50 AND stop_words / per_word < 0.02 AND 3 * foreign_letters <= word_chars
            THEN 'stop_words' END,
        CASE WHEN n_dup_lines / per_line > 0.4 THEN 'duplicate_lines' END,
        CASE WHEN bullets / per_line > 0.9 THEN 'bullet_lines' END,
        CASE WHEN ellipses / per_line > 0.3 THEN 'ellipsis_lines' END) AS broken_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND broken_rules = '' AS kept, broken_rules
FROM judged
"""

INFILLING_DIGESTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || sha256('7:' || doc_id)[place:place + 7])::BIGINT FOR place IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, coalesce(array_to_string(lines[1:low], ''), '') AS head,
        coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(lines[high + 1:n], ''), '') AS tail
    FROM cut
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN whole WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
        ELSE concat('<S>', tail, '<P>', head, '<M>', middle) END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
"""

PAGE_VERDICTS_SQL = rf"""
WITH split AS (
    SELECT page_id, url, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            '{ascii_uppercase}', '{ascii_lowercase}') AS host
    FROM pages
), sites(site, folder, action) AS (
    VALUES {", ".join(map(str, SITE_RULES))}
), patterns AS (
    SELECT pattern, action, '(?is)' || regexp_replace(regexp_replace(
        replace(replace(regexp_replace(pattern, '[.?]', '\\\0', 'g'), '*', '.*'), '^', '([^a-z0-9_.%-]|$)'),
        '^\|\|', '^[^:]*://([^/?#]*\\.)?'), '\|$', '$') AS regex
    FROM (SELECT unnest({[*DEFAULT_BLOCK_PATTERNS]}) AS pattern, 'block' AS action
        UNION ALL SELECT unnest({[*DEFAULT_ALLOW_PATTERNS]}), 'allow')
), judged AS (
    SELECT *,
        (SELECT arg_max({{rule: site || folder, action: action}}, length(site || folder)) FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, folder)) AS by_site,
        (SELECT max({{allows: action = 'allow', size: length(pattern), pattern: pattern, action: action}}) FROM patterns
            WHERE regexp_matches(url, regex)) AS by_pattern
    FROM split
)
SELECT page_id, host, path, by_site.rule AS rule, coalesce(by_site.action, by_pattern.action, 'allow') AS verdict,
    if(by_site IS NULL, by_pattern.pattern, NULL) AS pattern
FROM judged
"""

SOURCE_DIVERGENCE_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term,
        1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT document) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS MATERIALIZED (
    SELECT lang, source, term, q, n,
        1 + 1000000000::HUGEINT * (coalesce(n, 0) + 5) // sum(coalesce(n, 0) + 5) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN vocabulary USING (lang)
        LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
), distances AS (
    SELECT lang, one.source, other.source AS item, sum(abs(one.p - other.p)) AS value
    FROM shares AS one JOIN shares AS other USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM sources JOIN sources AS others(lang, item) USING (lang) LEFT JOIN distances USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 50
"""
