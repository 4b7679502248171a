SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM {{account_segments}}
