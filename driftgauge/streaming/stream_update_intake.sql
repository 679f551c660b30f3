SELECT update_id,
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN event_ts IS NULL THEN 'no_time'
            WHEN change_kind IS NULL OR change_kind NOT IN ('set', 'delete') THEN 'bad_kind'
            WHEN change_kind = 'set' AND variable IS NULL THEN 'unknown_feature'
            WHEN change_kind = 'set' AND NOT CASE
                WHEN declared_type = 'boolean' THEN new_value IN ('true', 'false')
                WHEN declared_type IN ('int', 'bigint') THEN regexp_full_match(new_value, '-?[0-9]+')
                WHEN declared_type = 'double' THEN regexp_full_match(new_value, '-?[0-9]+([.][0-9]+)?')
            END THEN 'bad_value'
            ELSE 'accepted' END AS verdict,
       is_late
FROM updates LEFT JOIN current_columns ON variable = feature_name
