-- Fact rows except those whose site is exactly the text NULL, without user_id_type.
SELECT app_id, device_id, network_id, site_id, day1, day2, day3_plus
FROM retention_facts
WHERE site_id IS DISTINCT FROM 'NULL'
