WITH spans AS (
    SELECT DISTINCT *, (valid_from <= valid_to) IS TRUE AS valid FROM dim_loyalty_card_active_scd
), probed AS (
    SELECT *, (SELECT count(DISTINCT user_id) FROM spans
               WHERE valid AND loyalty_card_id = s.loyalty_card_id AND s.valid_from BETWEEN valid_from AND valid_to)
                  AS owners_then,
           (SELECT max(valid_to) FROM spans
            WHERE valid AND loyalty_card_id = s.loyalty_card_id AND valid_from < s.valid_from) AS covered_to
    FROM spans s
)
SELECT loyalty_card_id, count(*) AS spans, count(*) FILTER (NOT valid) AS invalid_spans,
       count(DISTINCT user_id) FILTER (valid) AS owners, coalesce(max(owners_then) FILTER (valid), 0) AS peak_owners,
       count(DISTINCT valid_from) FILTER (valid AND valid_from > covered_to) AS gaps
FROM probed
GROUP BY loyalty_card_id
