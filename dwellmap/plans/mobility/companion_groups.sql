WITH RECURSIVE links AS (
    SELECT subscriber_a AS one, subscriber_b AS other FROM companions
    UNION ALL SELECT subscriber_b, subscriber_a FROM companions
),
reached AS (
    SELECT one AS subscriber, one AS member FROM links
    UNION SELECT subscriber, other FROM reached JOIN links ON one = member
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT subscriber, min(member) AS group_id FROM reached GROUP BY subscriber)
