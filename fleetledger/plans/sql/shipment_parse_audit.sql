WITH p AS (
    SELECT report_id, count(*) AS n_pages, count(*) FILTER (WHERE text IS NULL) AS n_null_pages
    FROM pdf_pages GROUP BY ALL
),
l AS (
    SELECT report_id, count(*) AS n_lines,
           count(*) FILTER (WHERE regexp_matches(line, '[0-9]{14}')) AS n_candidates,
           count(*) FILTER (WHERE regexp_matches(line, '(\p{Nd}{2,5})[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}{2,5})[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś0-9&\.\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}{15})[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+,\p{Nd}+|\p{Nd}+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{L}\p{Nl}\p{M}\p{Nd}\p{Pc}]+)?[\t\n\x0B\f\r\x{85}\p{Z}]*(\p{Nd}+)?[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)[\t\n\x0B\f\r\x{85}\p{Z}]*/[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)[\t\n\x0B\f\r\x{85}\p{Z}]+\p{Nd}[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)?[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)?[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)?')) AS n_matched,
           count(*) FILTER (WHERE regexp_matches(line, '[0-9]{14}') AND NOT regexp_matches(line, '(\p{Nd}{2,5})[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}{2,5})[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś0-9&\.\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}{15})[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+,\p{Nd}+|\p{Nd}+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{L}\p{Nl}\p{M}\p{Nd}\p{Pc}]+)?[\t\n\x0B\f\r\x{85}\p{Z}]*(\p{Nd}+)?[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)[\t\n\x0B\f\r\x{85}\p{Z}]*/[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)[\t\n\x0B\f\r\x{85}\p{Z}]+\p{Nd}[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)?[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)?[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)?')) AS n_unmatched
    FROM page_lines GROUP BY ALL
)
SELECT p.report_id, p.n_pages, p.n_null_pages, coalesce(l.n_lines, 0) AS n_lines,
       coalesce(l.n_candidates, 0) AS n_candidates, coalesce(l.n_matched, 0) AS n_matched,
       coalesce(l.n_unmatched, 0) AS n_unmatched
FROM p LEFT JOIN l USING (report_id)
