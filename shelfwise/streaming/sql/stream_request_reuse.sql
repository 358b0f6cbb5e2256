-- uses: single_requests
WITH RECURSIVE ordered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, n ORDER BY requested_at, request_id) AS turn,
         (SELECT max(received_at) FROM purchases p
          WHERE p.customer_id = r.customer_id AND p.received_at <= r.requested_at) AS last_purchase
  FROM single_requests r
), decided AS (
  SELECT request_id, customer_id, n, turn, request_id AS computed_by, requested_at AS computed_at FROM ordered WHERE turn = 1
  UNION ALL
  SELECT request_id, customer_id, n, turn, if(fresh, computed_by, request_id), if(fresh, computed_at, requested_at)
  FROM (SELECT o.*, computed_by, computed_at,
               requested_at < computed_at + INTERVAL 300 SECONDS AND coalesce(last_purchase <= computed_at, true) AS fresh
        FROM decided d JOIN ordered o ON o.customer_id = d.customer_id AND o.n = d.n AND o.turn = d.turn + 1)
)
SELECT request_id, customer_id, n, computed_by <> request_id AS cache_hit, computed_by FROM decided
