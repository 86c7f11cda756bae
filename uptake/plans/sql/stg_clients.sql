SELECT client_id, district_id,
       if(digits[3:4]::INT > 50, 'F', 'M') AS gender,
       98 - digits[1:2]::INT AS client_age
FROM (SELECT *, CASE WHEN birth_number >= 0 THEN printf('%06d', birth_number) END AS digits
      FROM bank_client)
