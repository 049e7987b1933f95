"""Source tables and their schemas.

All timestamps are ``timestamp_ntz``, so results do not depend on the session time zone.
"""

from stampbook.sources.reading import Source

USER_EVENTS = Source(
    "fact_user",
    """event_id bigint, event_date_time timestamp_ntz, user_id bigint, external_user_ref string,
    event_type string, is_most_recent boolean, origin string, channel string, brand string,
    inserted_date_time timestamp_ntz, updated_date_time timestamp_ntz""",
)

CARD_ADDS = Source(
    "fact_loyalty_card_add",
    """event_id bigint, event_date_time timestamp_ntz, auth_type string, event_type string,
    loyalty_card_id bigint, loyalty_plan bigint, loyalty_plan_name string, is_most_recent boolean,
    channel string, origin string, brand string, user_id bigint, external_user_ref string,
    email_domain string, inserted_date_time timestamp_ntz, updated_date_time timestamp_ntz""",
)

CARD_REMOVALS = Source(
    "fact_loyalty_card_removed",
    """event_id bigint, event_date_time timestamp_ntz, loyalty_card_id bigint, loyalty_plan bigint,
    is_most_recent boolean, channel string, brand string, origin string, user_id bigint,
    external_user_ref string, email_domain string, inserted_date_time timestamp_ntz,
    updated_date_time timestamp_ntz""",
)

STATUS_CHANGES = Source(
    "fact_loyalty_card_status_change",
    """event_id bigint, event_date_time timestamp_ntz, loyalty_card_id bigint, loyalty_plan_id bigint,
    loyalty_plan_name string, from_status_id bigint, from_status string, to_status_id bigint,
    to_status string, is_most_recent boolean, origin string, channel string, user_id bigint,
    email_domain string, inserted_date_time timestamp_ntz, updated_date_time timestamp_ntz""",
)

TRANSACTIONS = Source(
    "fact_transaction",
    """event_id bigint, event_date_time timestamp_ntz, user_id bigint, transaction_id string,
    provider_slug string, loyalty_plan_name string, transaction_date timestamp_ntz,
    spend_amount decimal(18,2), spend_currency string, loyalty_id string, loyalty_card_id bigint,
    merchant_id bigint, payment_account_id bigint, settlement_key string,
    inserted_date_time timestamp_ntz, updated_date_time timestamp_ntz""",
)

VOUCHERS = Source(
    "fact_voucher",
    """created timestamp_ntz, loyalty_card_id bigint, state string, earn_type string, voucher_code string,
    redemption_tracked boolean, date_redeemed timestamp_ntz, date_issued timestamp_ntz,
    expiry_date timestamp_ntz, time_to_redemption int, days_left_on_vouchers int, days_valid_for int""",
)

API_CALLS = Source(
    "fact_api_response_time",
    "api_id bigint, date_time timestamp_ntz, method string, path string, channel string, response_time int",
)

CARDS = Source(
    "dim_loyalty_card",
    """loyalty_card_id bigint, add_auth_status string, add_auth_date_time timestamp_ntz, join_status string,
    join_date_time timestamp_ntz, register_status string, register_date_time timestamp_ntz,
    updated timestamp_ntz, link_date timestamp_ntz, created timestamp_ntz, orders int,
    originating_journey string, is_deleted boolean, loyalty_plan_id bigint, loyalty_plan_company string,
    loyalty_plan_slug string, loyalty_plan_tier int, loyalty_plan_name_card string,
    loyalty_plan_name string, loyalty_plan_category_id bigint, loyalty_plan_category string""",
)

OWNERSHIP = Source(
    "dim_loyalty_card_active_scd",
    """loyalty_card_id bigint, user_id bigint, channel string, removed boolean,
    valid_from timestamp_ntz, valid_to timestamp_ntz""",
)

USERS = Source(
    "dim_user",
    """user_id bigint, channel_id bigint, date_joined timestamp_ntz, is_active boolean, is_staff boolean,
    is_superuser boolean, is_tester boolean, last_login timestamp_ntz, marketing_code_id bigint,
    salt string""",
)

CALENDAR = Source(
    "dim_date",
    """date date, year int, quarter int, month int, monthname string, dayofmonth int, dayofweek int,
    weekofyear int, dayofyear int, dayname string, weekpart string, daynumber int, yearnumber int,
    quarternumber int, monthnumber int, year_quarter string, year_month string, start_of_month date,
    end_of_month date, start_of_year date, end_of_year date, start_of_quarter date, end_of_quarter date,
    start_of_week date, end_of_week date, financial_year int, financial_quarter int, financial_month int,
    financial_weekofyear int, financial_dayofyear int, financial_year_quarter string,
    financial_year_month string, start_of_financial_year date, end_of_financial_year date,
    start_of_financial_quarter date, end_of_financial_quarter date""",
)

STATUSES = Source(
    "status_lookup",
    "code bigint, status_type string, status_group string, status_rollup string",
)

EVENT_SOURCES = (USER_EVENTS, CARD_ADDS, CARD_REMOVALS, STATUS_CHANGES, TRANSACTIONS)

# Sales ledger tables, used only by the sales reconciliation.
SALES = Source("orders", "o_orderkey bigint, o_totalprice double")
SALE_LINES = Source(
    "lineitem", "l_orderkey bigint, l_partkey bigint, l_quantity double"
)
PRODUCTS = Source("part", "p_partkey bigint, p_retailprice double")
