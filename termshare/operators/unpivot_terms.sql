-- Every raw fetch in long form, one row per term.
SELECT geoName, 'vpn' AS search_term, vpn AS search_term_interest, start_date, end_date, batch_date FROM interest_raw
UNION ALL SELECT geoName, 'hack', hack, start_date, end_date, batch_date FROM interest_raw
UNION ALL SELECT geoName, 'cyber', cyber, start_date, end_date, batch_date FROM interest_raw
UNION ALL SELECT geoName, 'security', security, start_date, end_date, batch_date FROM interest_raw
UNION ALL SELECT geoName, 'wifi', wifi, start_date, end_date, batch_date FROM interest_raw
