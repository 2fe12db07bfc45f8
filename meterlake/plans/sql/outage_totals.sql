SELECT sum(monthly_outages)::BIGINT AS total_outages, count(*) AS impacted_meters
FROM site_addresses
WHERE monthly_outages > 34
