SELECT fetched_at, CAST(payload::JSON ->> 'date' AS DATE) AS rate_date,
       upper(regexp_replace(k, '^\s+|\s+$', '', 'g')) AS currency_code,
       CAST((payload::JSON -> 'rates') ->> k AS DOUBLE) AS rate_from_azn,
       CASE WHEN CAST((payload::JSON -> 'rates') ->> k AS DOUBLE) > 0
            THEN CAST(round_even(1.0 / CAST((payload::JSON -> 'rates') ->> k AS DOUBLE), 6) AS DECIMAL(18, 6))
            ELSE CAST(0 AS DECIMAL(18, 6)) END AS rate_to_azn
FROM fx_payloads, unnest(json_keys(payload::JSON -> 'rates')) AS t(k)
