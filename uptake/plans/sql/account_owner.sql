-- uses: stg_accounts stg_clients stg_districts
SELECT account.*, person.client_id, gender, client_age,
       avg_salary AS district_avg_salary, unemployment_rate AS district_unemployment_rate,
       crimes_count AS district_crimes_count, urban_ratio AS district_urban_ratio
FROM stg_accounts AS account
LEFT JOIN stg_districts AS branch ON branch.district_id = account.district_id
LEFT JOIN bank_disp AS link ON link.account_id = account.account_id AND link.type = 'OWNER'
LEFT JOIN stg_clients AS person ON person.client_id = link.client_id
