WITH announced AS (
    SELECT customer_id AS id, feature_name AS variable, update_id, new_value
    FROM updates JOIN newest ON event_ts > previous_ts AND event_ts <= latest_ts
    WHERE change_kind = 'set'
    QUALIFY row_number() OVER (PARTITION BY customer_id, feature_name ORDER BY event_ts DESC, update_id DESC) = 1
)
SELECT variable,
       CASE WHEN update_id IS NULL THEN if(latest_value IS DISTINCT FROM previous_value, 'unexplained', 'unchanged')
            WHEN latest_value IS NOT DISTINCT FROM new_value THEN 'applied'
            WHEN latest_value IS NOT DISTINCT FROM previous_value THEN 'not_applied'
            ELSE 'overridden' END AS outcome,
       count(*) AS customers
FROM matched LEFT JOIN announced USING (id, variable)
WHERE rn1 = 1 AND rows_previous = 1 AND rows_latest = 1
  AND variable IN ('ind_age_band', 'ind_occupation', 'ind_employer', 'ind_loyalty_tier', 'ind_channel',
                   'ind_engagement', 'ind_payment_method', 'ind_email_opt_in')
GROUP BY ALL
