WITH households AS (
    SELECT week, variable, household, count(DISTINCT id) AS members,
           count(DISTINCT if(declared_type = 'double' AND value = '-0.0', '0.0', value)) > 1 AS conflicts,
           count(value) NOT IN (0, count(*)) AS partly_null
    FROM cells JOIN weeks USING (table_version) JOIN listed USING (table_version, variable)
    WHERE starts_with(variable, 'hh_') AND household IS NOT NULL AND id IS NOT NULL
    GROUP BY week, variable, household
)
SELECT week, variable, count(*) AS shared_households, count(*) FILTER (conflicts) AS conflicting_households,
       sum(if(conflicts, members, 0))::BIGINT AS customers_affected,
       count(*) FILTER (partly_null) AS partly_null_households
FROM households WHERE members > 1 GROUP BY ALL
