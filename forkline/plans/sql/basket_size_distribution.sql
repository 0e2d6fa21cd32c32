SELECT coalesce(json_array_length(CASE WHEN json_type(event_value -> 'product_payments') = 'ARRAY'
                                      THEN event_value -> 'product_payments' END), 0)::INTEGER AS lines,
       count(*) AS events
FROM outbox WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
GROUP BY 1
