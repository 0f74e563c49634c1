-- Each distinct country text with the country it matches by full name (over 3 characters) or ISO-3 code.
WITH v AS (SELECT country, count(DISTINCT application_id) AS applications
           FROM onboarding_applications GROUP BY country)
SELECT v.country, c.country_key IS NOT NULL AS matched, c.country_key,
  c.country_iso_name AS country_full_name, c.region, c.risk_level, CAST(v.applications AS BIGINT) AS applications
FROM v LEFT JOIN dim_country c ON (CASE WHEN length(v.country) > 3 THEN c.country_iso_name = v.country
                                        ELSE c.country_iso3_code = v.country END)
