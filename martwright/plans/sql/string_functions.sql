-- String functions on each distinct country text.
SELECT country, CAST(length(country) AS INTEGER) AS length, contains(country, '_') AS has_underscore,
  country LIKE '%an%' AS like_an, NOT regexp_full_match(country, '[A-Z]{3}') AS not_iso3_shape,
  md5(coalesce(country, '')) AS md5, 'country' || coalesce('-' || country, '') AS labelled,
  md5(coalesce(country, '')) AS country_key
FROM (SELECT DISTINCT country FROM onboarding_applications)
