-- Every distinct country value of the subscription events.
SELECT DISTINCT country FROM subscriber_events
