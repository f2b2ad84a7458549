-- Area label to country code by pattern: drop a trailing BZN/CTA/CTY, take two letters in upper case.
SELECT DISTINCT area_display_name, upper(substr(regexp_replace(area_display_name, ' (BZN|CTA|CTY)$', ''), 1, 2)) AS country_code
FROM (SELECT area_display_name FROM price_rows UNION ALL SELECT area_display_name FROM load_rows UNION ALL SELECT area_display_name FROM generation_rows)
