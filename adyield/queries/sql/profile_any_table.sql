WITH names AS (
    SELECT unnest(range(8)) AS place,
           unnest(['l_orderkey', 'l_partkey', 'l_suppkey', 'l_linenumber', 'l_quantity',
                   'l_extendedprice', 'l_discount', 'l_tax']) AS column_name
), numbers AS (
    SELECT unnest(range(8)) AS place,
           unnest([l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity,
                   l_extendedprice, l_discount, l_tax]::DOUBLE[]) AS value
    FROM lineitem
)
SELECT column_name, (SELECT count(*) FROM lineitem) - count(value) AS missing_count,
       count(value) AS value_count,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM names LEFT JOIN (SELECT * FROM numbers WHERE isfinite(value)) USING (place)
GROUP BY column_name
