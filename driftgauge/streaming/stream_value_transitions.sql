WITH steps AS (
    SELECT make_timestamp(epoch_us(event_ts))::DATE AS event_day, feature_name,
           lag(new_value) OVER w AS previous_value, new_value AS latest_value
    FROM updates
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL AND change_kind = 'set'
      AND feature_name IN ('ind_loyalty_tier', 'ind_channel', 'ind_engagement', 'ind_payment_method')
    WINDOW w AS (PARTITION BY customer_id, feature_name ORDER BY event_ts, update_id)
    QUALIFY row_number() OVER w > 1
)
SELECT *, count(*) AS transitions,
       CASE WHEN coalesce(previous_value, latest_value) IS NULL THEN 'both_null'
            WHEN previous_value IS NULL THEN 'new_in_latest'
            WHEN latest_value IS NULL THEN 'missing_in_latest'
            WHEN previous_value = latest_value THEN 'stayed'
            ELSE 'moved' END AS transition_type
FROM steps GROUP BY ALL
