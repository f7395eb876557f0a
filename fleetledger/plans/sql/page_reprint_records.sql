WITH page_marks AS (
    SELECT report_id, line_no, line, regexp_matches(line, '^Strona [0-9]') AS opens,
           count(*) FILTER (regexp_matches(line, '^Strona [0-9]')) OVER (PARTITION BY report_id ORDER BY line_no) AS page
    FROM lines
    WHERE regexp_matches(line, '^Strona [0-9]') OR contains(line, 'Nr rej') OR contains(line, 'Data ') OR contains(line, 'Razem')
),
page_texts AS (
    SELECT report_id, page, list(line ORDER BY line_no) AS texts, list(line_no ORDER BY line_no) AS numbers
    FROM page_marks WHERE NOT opens GROUP BY ALL
),
reprints AS (
    SELECT n.report_id, unnest(n.numbers[1:coalesce(list_max(list_filter(range(1, least(len(n.texts), len(o.texts)) + 1),
               lambda k: n.texts[1:k] = o.texts[len(o.texts) - k + 1:])), 0)]) AS line_no
    FROM page_texts n JOIN page_texts o ON o.report_id = n.report_id AND o.page = n.page - 1
),
page_kept AS (
    SELECT *, replace(pieces[2], ',', '.') AS mpal_t, replace(pieces[7], ',', '.') AS stops_t
    FROM placed ANTI JOIN reprints USING (report_id, line_no)
)
SELECT report_id, line_no, line, reg_number, date, CAST(CAST(mpal_t AS DECIMAL(38, 12)) AS DOUBLE) AS mpal, CAST(stops_t AS BIGINT) AS stops,
       (report_id, line_no) NOT IN (SELECT (report_id, line_no) FROM records) AS restored
FROM page_kept
WHERE report_id NOT IN (
    SELECT report_id FROM page_kept
    WHERE NOT regexp_full_match(mpal_t, '[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(stops_t, '[0-9]+'))
