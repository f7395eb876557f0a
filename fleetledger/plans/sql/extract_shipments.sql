SELECT report_id, page_no, line_pos, start_kod, start_miasto, stop_kod, stop_miasto, miejsce, nr, mpal, km, stref, staw, waga_br, waga_przel, kwota, kosztow, konto FROM page_shipments
