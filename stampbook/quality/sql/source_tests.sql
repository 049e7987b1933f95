-- uses: source_events
WITH sources AS (
    SELECT unnest(['fact_user', 'fact_loyalty_card_add', 'fact_loyalty_card_removed',
                   'fact_loyalty_card_status_change', 'fact_transaction']) AS name
), results(source, test, column_name, failures) AS (
    SELECT name, 'unique', 'event_id',
           (SELECT count(*)
            FROM (SELECT 1 FROM source_events WHERE source = name GROUP BY event_id HAVING count(*) > 1))
    FROM sources
    UNION ALL
    SELECT name, 'not_null', 'user_id', (SELECT count(*) FROM source_events WHERE source = name AND user_id IS NULL)
    FROM sources
    UNION ALL
    SELECT name, 'relationships', 'user_id',
           (SELECT count(user_id) FROM source_events ANTI JOIN dim_user USING (user_id) WHERE source = name)
    FROM sources
    UNION ALL
    SELECT name, 'relationships', 'loyalty_card_id',
           (SELECT count(loyalty_card_id) FROM source_events ANTI JOIN dim_loyalty_card USING (loyalty_card_id)
            WHERE source = name)
    FROM sources WHERE name <> 'fact_user'
    UNION ALL
    SELECT 'fact_loyalty_card_status_change', 'relationships', 'to_status_id', count(to_status_id)
    FROM fact_loyalty_card_status_change ANTI JOIN status_lookup ON code = to_status_id
    UNION ALL
    SELECT 'fact_user', 'accepted_values', 'event_type', count(*)
    FROM fact_user WHERE event_type NOT IN ('CREATED', 'DELETED', 'REFRESH')
    UNION ALL
    SELECT 'fact_loyalty_card_add', 'accepted_values', 'auth_type', count(*)
    FROM fact_loyalty_card_add WHERE auth_type NOT IN ('JOIN', 'REGISTER', 'AUTH', 'ADD AUTH')
)
SELECT *, failures = 0 AS passed FROM results
