SELECT *
FROM (
    VALUES
        ('rfm_customer_segments', 'csv', (SELECT count(*) FROM {{rfm_segments}})),
        ('top_products_revenue', 'csv', (SELECT count(*) FROM {{top_products_report}})),
        ('shipping_delays_by_country', 'csv', (SELECT count(*) FROM {{shipping_delays_report}})),
        ('customer_roster_report', 'markdown', (SELECT count(*) FROM {{roster_entries}})),
        ('executive_risk_summary', 'markdown', (SELECT count(*) FROM {{executive_risk_report}})),
        ('customer_segmentation_map', 'chart', (SELECT count(*) FROM {{rfm_scatter_data}})),
        ('segment_behavior_profiles', 'chart', (SELECT count(*) FROM {{segment_profile_heatmap}})),
        ('top_products_chart', 'chart', (SELECT count(*) FROM {{top_products_report}})),
        ('shipping_latency_delays', 'chart', (SELECT count(*) FROM {{slowest_countries}}))
) artifacts (artifact, format, row_count)
