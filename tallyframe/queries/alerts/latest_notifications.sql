SELECT notification_id, alert_id, title, user_id, dimension_value, query_interval, generation_date,
       reported_val, compared_val
FROM alert_notifications JOIN alert_definitions USING (alert_id)
WHERE generation_date = (
  SELECT max(try_cast(generation_date[:10] AS DATE))::VARCHAR FROM alert_notifications
  WHERE regexp_full_match(generation_date, '\d{4}-\d\d-\d\d(\.deleted)?'))
