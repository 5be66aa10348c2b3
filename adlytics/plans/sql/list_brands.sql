SELECT CAST(row_number() OVER (ORDER BY brand) AS INTEGER) AS position, brand FROM (SELECT DISTINCT brand FROM dim_campaign)
