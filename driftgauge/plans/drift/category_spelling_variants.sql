WITH spellings AS (
    SELECT variable, value AS spelling,
           lower(trim(regexp_replace(nfc_normalize(value), '[ \t\r\n]+', ' ', 'g'), ' ')) AS normal_form,
           count(*) FILTER (table_version = latest_version) AS freq_latest,
           count(*) FILTER (table_version = previous_version) AS freq_previous
    FROM cells JOIN newest_monitored USING (variable)
    WHERE table_version IN (latest_version, previous_version) AND value IS NOT NULL GROUP BY ALL
)
SELECT *, first(spelling) OVER (w ORDER BY freq_latest + freq_previous DESC, spelling) AS main_spelling
FROM spellings WINDOW w AS (PARTITION BY variable, normal_form) QUALIFY count(*) OVER w > 1
