WITH cells AS (
    SELECT segment,
           unnest(['Avg Recency (Days)', 'Avg Frequency (Orders)', 'Avg Spend ($)']) AS metric,
           (100 * unnest([recency, frequency, monetary]))::HUGEINT AS hundredths
    FROM {{account_segments}}
), totals AS (
    SELECT segment, metric, sum(hundredths) AS total, count(hundredths) AS n FROM cells GROUP BY ALL
)
SELECT segment, metric, total / (100 * n) AS value,
       format('{:,.1f}', sign(total) * ((abs(total) + 5 * n) // (10 * n)) / 10) AS label
FROM totals
