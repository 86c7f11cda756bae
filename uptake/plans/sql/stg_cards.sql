-- uses: calendar
SELECT card_id, disp_id, type AS card_type, decoded AS issued_date
FROM bank_card LEFT JOIN calendar ON left(replace(issued, ' ', ''), 6) = printf('%06d', date)
