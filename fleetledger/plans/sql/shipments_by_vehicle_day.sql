WITH d AS (
    SELECT DISTINCT report_id, line_no, line FROM report_lines WHERE line IS NOT NULL
),
k AS (
    SELECT report_id, line_no,
           CASE WHEN contains(line, 'Nr rej') OR contains(line, 'Data ') OR contains(line, 'Razem') THEN
               CASE WHEN starts_with(line, 'Data') OR starts_with(line, 'Razem') THEN NULL
                    ELSE nullif(CASE WHEN starts_with(line, 'Nr rej. ') THEN replace(line, 'Nr rej. ', '') ELSE line END, '') END
           END AS reg0,
           CASE WHEN (contains(line, 'Nr rej') OR contains(line, 'Data ') OR contains(line, 'Razem')) AND starts_with(line, 'Data')
                THEN nullif(regexp_extract(replace(line, 'Data', ''), '\d{2}-\d{2}-\d{2}'), '') END AS date0
    FROM d
),
f AS (
    SELECT report_id, line_no,
           last_value(reg0 IGNORE NULLS) OVER w AS reg_number,
           last_value(date0 IGNORE NULLS) OVER w AS date
    FROM k
    WINDOW w AS (PARTITION BY report_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT s.report_id, s.line_no, f.reg_number, f.date, s.start_kod, s.start_miasto, s.stop_kod, s.stop_miasto, s.miejsce, s.nr, s.mpal, s.km, s.stref, s.staw, s.waga_br, s.waga_przel, s.kwota, s.kosztow, s.konto
FROM line_shipments s JOIN f USING (report_id, line_no)
