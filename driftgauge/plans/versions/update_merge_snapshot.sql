WITH head AS (SELECT table_version, commit_ts FROM table_commits QUALIFY table_version = max(table_version) OVER ()),
pending AS (
    SELECT updates.*, row_number() OVER (ORDER BY event_ts, update_id) AS step
    FROM updates, head WHERE customer_id IS NOT NULL AND event_ts > commit_ts
),
deletes AS (SELECT customer_id, max(step) AS deleted_at FROM pending WHERE change_kind = 'delete' GROUP BY ALL),
last_sets AS (
    SELECT customer_id, feature_name, new_value
    FROM pending LEFT JOIN deletes USING (customer_id)
    WHERE change_kind = 'set' AND step > coalesce(deleted_at, 0)
      AND feature_name IN ('ind_age_band', 'ind_occupation', 'ind_employer', 'ind_loyalty_tier', 'ind_channel',
                           'ind_engagement', 'ind_payment_method')
    QUALIFY step = max(step) OVER (PARTITION BY customer_id, feature_name)
),
written AS (
    SELECT customer_id, map_from_entries(list((feature_name, new_value))) AS new FROM last_sets GROUP BY ALL
),
survivors AS (FROM feature_snapshots SEMI JOIN head USING (table_version) ANTI JOIN deletes USING (customer_id))
SELECT customer_id, household_id,
       if(map_contains(new, 'ind_age_band'), new['ind_age_band'], ind_age_band) AS ind_age_band,
       if(map_contains(new, 'ind_occupation'), new['ind_occupation'], ind_occupation) AS ind_occupation,
       if(map_contains(new, 'ind_employer'), new['ind_employer'], ind_employer) AS ind_employer,
       if(map_contains(new, 'ind_loyalty_tier'), new['ind_loyalty_tier'], ind_loyalty_tier) AS ind_loyalty_tier,
       if(map_contains(new, 'ind_channel'), new['ind_channel'], ind_channel) AS ind_channel,
       if(map_contains(new, 'ind_engagement'), new['ind_engagement'], ind_engagement) AS ind_engagement,
       if(map_contains(new, 'ind_payment_method'), new['ind_payment_method'], ind_payment_method) AS ind_payment_method
FROM survivors FULL JOIN written USING (customer_id)
