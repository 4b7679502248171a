-- Every account's scores and segment, with its spend in exact cents.
WITH measures AS (SELECT 'all' AS scope, * FROM {{account_measures}})
SELECT * EXCLUDE (scope) FROM {{scored_measures}}
