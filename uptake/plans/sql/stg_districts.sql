SELECT a1 AS district_id, a2 AS district_name, a3 AS region,
       try_cast(round(n[1]) AS INT) AS population,
       n[2] AS urban_ratio, n[3] AS avg_salary, n[4] AS unemployment_rate,
       try_cast(round(n[5]) AS INT) AS entrepreneurs_per_1000,
       try_cast(round(n[6]) AS INT) AS crimes_count
FROM (SELECT *, [CASE WHEN isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
                 FOR cell IN [a4, a10, a11, a13, a14, a16]] AS n
      FROM bank_district)
