-- Days-supply bands; null days supply counts as 30.
SELECT DISTINCT correlation_id, ds AS days_supply,
       CASE WHEN ds <= 83 THEN '0-83' ELSE '84+' END AS band_two,
       CASE WHEN ds BETWEEN 1 AND 30 THEN '1-30' WHEN ds BETWEEN 31 AND 90 THEN '31-90' ELSE '90+' END AS band_three,
       CASE WHEN ds <= 60 THEN '0-60' WHEN ds <= 120 THEN '61-120' ELSE '121+' END AS band_legacy
FROM (SELECT correlation_id, CAST(coalesce(days_supply, 30) AS INTEGER) AS ds FROM claims WHERE fill_status = 'filled')
