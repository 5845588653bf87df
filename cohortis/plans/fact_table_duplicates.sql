-- Fact rows occurring at least twice.
SELECT app_id, device_id, network_id, site_id, day1, day2, day3_plus, user_id_type, count(*) AS copies
FROM retention_facts GROUP BY ALL HAVING count(*) >= 2
