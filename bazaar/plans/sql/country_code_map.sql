SELECT country,
       CASE lower(trim(country))
           WHEN 'azerbaijan' THEN 'AZ' WHEN 'az' THEN 'AZ' WHEN 'turkey' THEN 'TR' WHEN 'tr' THEN 'TR'
           WHEN 'russia' THEN 'RU' WHEN 'ru' THEN 'RU' WHEN 'united states' THEN 'US' WHEN 'usa' THEN 'US'
           WHEN 'us' THEN 'US' WHEN 'germany' THEN 'DE' WHEN 'de' THEN 'DE' WHEN 'georgia' THEN 'GE'
           WHEN 'ge' THEN 'GE' ELSE upper(trim(country)) END AS country_code,
       count(*) AS rows, count(DISTINCT left(trim(customer_id), 50)) AS customers
FROM customer_files GROUP BY country
