WITH merged AS (
    FROM {{order_updates_merge}}
), latest AS (
    WITH order_headers AS (FROM merged) FROM {{rfm_segments}}
)
SELECT coalesce(latest.company_name, earlier.company_name) AS company_name,
       latest.recency, latest.frequency, latest.monetary, latest.segment,
       earlier.segment AS old_segment,
       CASE
           WHEN earlier.segment IS NULL THEN 'added'
           WHEN latest.segment IS NULL THEN 'removed'
           WHEN latest.segment <> earlier.segment THEN 'moved'
           ELSE 'same'
       END AS change
FROM latest
FULL JOIN {{rfm_segments}} earlier ON latest.company_name IS NOT DISTINCT FROM earlier.company_name
