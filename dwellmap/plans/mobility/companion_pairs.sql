SELECT subscriber_a, subscriber_b, meetings, days, stations FROM companions
