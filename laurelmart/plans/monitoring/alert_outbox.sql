-- The outbox, without the freely worded message.
-- uses: timed_events, detect_alerts
WITH routes AS (
    SELECT subscription_id, alert_types, unnest(listed) AS recipient,
           generate_subscripts(listed, 1)::INT AS recipient_no
    FROM (SELECT *, regexp_extract_all(recipients, '[^ ]+') AS listed FROM alert_subscriptions)
)
SELECT event_id, alert_type, subscription_id, recipient_no, recipient,
       'ETL - ' || alert_type || ': ' || title AS subject,
       CASE WHEN alert_type = 'ERROR' THEN regexp_replace(error_text, '[^\x00-\x7F]', '', 'g') END AS detail
FROM detect_alerts
JOIN timed_events USING (event_id)
JOIN routes ON list_contains(string_split(alert_types, ' '), alert_type)
