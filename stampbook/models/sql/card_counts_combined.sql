-- uses: card_daily_events, card_state_snapshot
WITH reported AS (
    SELECT date, brand, loyalty_plan_name, loyalty_plan_company FROM card_daily_events
    UNION SELECT date, brand, loyalty_plan_name, loyalty_plan_company FROM card_state_snapshot
), matched AS (
    SELECT reported.*,
           link_request_pending AS requested_links, link_failed AS failed_links,
           link_successful AS successful_links, link_delete AS deleted_links,
           join_request_pending AS requested_joins, join_failed AS failed_joins,
           join_successful AS successful_joins, join_delete AS deleted_joins,
           link_success_state, link_failed_state, link_pending_state, link_removed_state AS link_deleted_state,
           join_success_state, join_failed_state, join_pending_state, join_removed_state AS join_deleted_state
    FROM reported
    LEFT JOIN card_daily_events USING (date, brand, loyalty_plan_name)
    LEFT JOIN card_state_snapshot USING (date, brand, loyalty_plan_name)
)
SELECT date, brand, loyalty_plan_name, loyalty_plan_company, coalesce(COLUMNS('.*(join|link).*'), 0) AS '\0'
FROM matched
