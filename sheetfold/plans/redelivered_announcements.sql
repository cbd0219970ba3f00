-- DuckDB statement of the redelivered_announcements report over the raw tables, used as an independent check.
SELECT stem, count(*) AS deliveries,
  count(DISTINCT (announced_at, delivery)) AS distinct_rows, max(delivery) AS max_delivery,
  min(announced_at) AS first_announced_at, max(announced_at) AS last_announced_at
FROM announcements GROUP BY stem HAVING count(*) > 1
