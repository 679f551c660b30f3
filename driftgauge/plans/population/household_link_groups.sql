WITH RECURSIVE memberships AS (
    SELECT DISTINCT customer_id, household_id FROM feature_snapshots
    WHERE customer_id IS NOT NULL AND household_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.household_id, b.household_id AS other FROM memberships a JOIN memberships b USING (customer_id)
),
-- Each household passes its lowest known name on to its neighbours, until no name gets lower.
names(household_id, group_id) USING KEY (household_id) AS (
    SELECT DISTINCT household_id, household_id FROM memberships
    UNION ALL
    SELECT other, min(names.group_id)
    FROM names JOIN links USING (household_id) JOIN recurring.names known ON known.household_id = other
    WHERE names.group_id < known.group_id GROUP BY other
),
groups AS (
    SELECT group_id, count(DISTINCT household_id) AS group_households, count(DISTINCT customer_id) AS group_customers
    FROM names JOIN memberships USING (household_id) GROUP BY ALL
)
SELECT household_id, group_id, group_households, group_customers, count(*) AS own_customers
FROM memberships JOIN names USING (household_id) JOIN groups USING (group_id) GROUP BY ALL
