SELECT start_kod, stop_kod, count(*) AS n_shipments,
       CAST(sum(CAST(replace(mpal, ',', '.') AS DECIMAL(38, 12))) AS DOUBLE) AS mpal,
       CAST(sum(CAST(km AS BIGINT)) AS BIGINT) AS km
FROM page_shipments GROUP BY ALL
