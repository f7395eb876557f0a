-- Shared steps of the shipment jobs: page lines and the shipment row grammar
-- with Unicode classes spelled out (DuckDB's \d, \s and \w are ASCII-only).
WITH page_lines AS (
    SELECT report_id, page_no, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS line_pos, unnest(parts) AS line
    FROM (SELECT report_id, page_no, string_split(text, chr(10)) AS parts FROM pdf_pages WHERE text IS NOT NULL)
),
page_shipments AS (
    SELECT report_id, page_no, line_pos,
       nullif(m.start_kod, '') AS start_kod,
       nullif(m.start_miasto, '') AS start_miasto,
       nullif(m.stop_kod, '') AS stop_kod,
       nullif(m.stop_miasto, '') AS stop_miasto,
       nullif(m.miejsce, '') AS miejsce,
       nullif(m.nr, '') AS nr,
       nullif(m.mpal, '') AS mpal,
       nullif(m.km, '') AS km,
       nullif(m.stref, '') AS stref,
       nullif(m.staw, '') AS staw,
       nullif(m.waga_br, '') AS waga_br,
       nullif(m.waga_przel, '') AS waga_przel,
       nullif(m.kwota, '') AS kwota,
       nullif(m.kosztow, '') AS kosztow,
       nullif(m.konto, '') AS konto
    FROM (SELECT report_id, page_no, line_pos, regexp_extract(line, '(\p{Nd}{2,5})[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}{2,5})[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś0-9&\.\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}{15})[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+,\p{Nd}+|\p{Nd}+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{L}\p{Nl}\p{M}\p{Nd}\p{Pc}]+)?[\t\n\x0B\f\r\x{85}\p{Z}]*(\p{Nd}+)?[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)[\t\n\x0B\f\r\x{85}\p{Z}]*/[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)[\t\n\x0B\f\r\x{85}\p{Z}]+\p{Nd}[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)?[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)?[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)?', ['start_kod', 'start_miasto', 'stop_kod', 'stop_miasto', 'miejsce', 'nr', 'mpal', 'km', 'stref', 'staw', 'waga_br', 'waga_przel', 'kwota', 'kosztow', 'konto']) AS m
          FROM page_lines WHERE regexp_matches(line, '(\p{Nd}{2,5})[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}{2,5})[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś0-9&\.\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}{15})[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+,\p{Nd}+|\p{Nd}+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{L}\p{Nl}\p{M}\p{Nd}\p{Pc}]+)?[\t\n\x0B\f\r\x{85}\p{Z}]*(\p{Nd}+)?[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)[\t\n\x0B\f\r\x{85}\p{Z}]*/[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)[\t\n\x0B\f\r\x{85}\p{Z}]+\p{Nd}[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)?[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)?[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)?'))
),
line_shipments AS (
    SELECT report_id, line_no,
       nullif(m.start_kod, '') AS start_kod,
       nullif(m.start_miasto, '') AS start_miasto,
       nullif(m.stop_kod, '') AS stop_kod,
       nullif(m.stop_miasto, '') AS stop_miasto,
       nullif(m.miejsce, '') AS miejsce,
       nullif(m.nr, '') AS nr,
       nullif(m.mpal, '') AS mpal,
       nullif(m.km, '') AS km,
       nullif(m.stref, '') AS stref,
       nullif(m.staw, '') AS staw,
       nullif(m.waga_br, '') AS waga_br,
       nullif(m.waga_przel, '') AS waga_przel,
       nullif(m.kwota, '') AS kwota,
       nullif(m.kosztow, '') AS kosztow,
       nullif(m.konto, '') AS konto
    FROM (SELECT report_id, line_no, regexp_extract(line, '(\p{Nd}{2,5})[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}{2,5})[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś0-9&\.\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}{15})[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+,\p{Nd}+|\p{Nd}+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{L}\p{Nl}\p{M}\p{Nd}\p{Pc}]+)?[\t\n\x0B\f\r\x{85}\p{Z}]*(\p{Nd}+)?[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)[\t\n\x0B\f\r\x{85}\p{Z}]*/[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)[\t\n\x0B\f\r\x{85}\p{Z}]+\p{Nd}[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)?[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)?[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)?', ['start_kod', 'start_miasto', 'stop_kod', 'stop_miasto', 'miejsce', 'nr', 'mpal', 'km', 'stref', 'staw', 'waga_br', 'waga_przel', 'kwota', 'kosztow', 'konto']) AS m
          FROM (SELECT DISTINCT report_id, line_no, line FROM report_lines)
          WHERE regexp_matches(line, '(\p{Nd}{2,5})[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}{2,5})[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś0-9&\.\- ]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}{15})[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+,\p{Nd}+|\p{Nd}+)[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{L}\p{Nl}\p{M}\p{Nd}\p{Pc}]+)?[\t\n\x0B\f\r\x{85}\p{Z}]*(\p{Nd}+)?[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)[\t\n\x0B\f\r\x{85}\p{Z}]*/[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)[\t\n\x0B\f\r\x{85}\p{Z}]+\p{Nd}[\t\n\x0B\f\r\x{85}\p{Z}]+([\p{Nd},]+)?[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)?[\t\n\x0B\f\r\x{85}\p{Z}]+(\p{Nd}+)?'))
)
