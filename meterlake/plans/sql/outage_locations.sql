SELECT DISTINCT meter_id, streetnumber || ' ' || streetname AS street,
       municipalitysubdivision || ', ' || municipality AS city, countrysubdivision AS state, postalcode AS zip,
       monthly_outages AS outages
FROM site_addresses
WHERE meter_id <> 'ID'
