SELECT customerID, TotalCharges,
       CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS total_charges,
       NOT coalesce(regexp_full_match(trim(TotalCharges, ' '), '[+-]?[0-9]+(\.[0-9]+)?'), false) AS is_missing
FROM subscribers
