-- Points of each log of the current documents, walked in list order.
WITH RECURSIVE cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id
                   ORDER BY fetched_at DESC, len(homeEvents) + len(awayEvents) DESC, len(homeEvents) DESC) AS rn
                 FROM game_events) WHERE rn = 1),
ev AS (SELECT game_id, 'H' AS side, generate_subscripts(homeEvents, 1) - 1 AS ord, unnest(homeEvents).type AS t FROM cur
       UNION ALL
       SELECT game_id, 'A' AS side, generate_subscripts(awayEvents, 1) - 1 AS ord, unnest(awayEvents).type AS t FROM cur),
walk AS (
  -- state: open (a point is open before this event), point_no of the open or last point
  SELECT game_id, side, ord, t,
         coalesce(t IN (1, 2), false) AS in_point,
         CASE WHEN coalesce(t IN (1, 2), false) THEN 1 ELSE 0 END AS point_no,
         coalesce(t IN (1, 2), false) AND NOT coalesce(t IN (12, 19, 15, 23, 28, 29, 30, 31, 32, 33), false) AS open_after
  FROM ev WHERE ord = 0
  UNION ALL
  SELECT e.game_id, e.side, e.ord, e.t,
         w.open_after OR coalesce(e.t IN (1, 2), false),
         CASE WHEN NOT w.open_after AND coalesce(e.t IN (1, 2), false) THEN w.point_no + 1 ELSE w.point_no END,
         (w.open_after OR coalesce(e.t IN (1, 2), false))
           AND NOT coalesce(e.t IN (12, 19, 15, 23, 28, 29, 30, 31, 32, 33), false)
  FROM walk w JOIN ev e ON e.game_id = w.game_id AND e.side = w.side AND e.ord = w.ord + 1),
q AS (SELECT *, coalesce(sum(CASE WHEN t BETWEEN 28 AND 33 THEN 1 ELSE 0 END)
                   OVER (PARTITION BY game_id, side ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quarter
      FROM walk)
SELECT game_id, side, point_no::INT AS point_no, arg_min(quarter, ord)::INT AS quarter,
       arg_min(t, ord) = 2 AS received,
       CASE WHEN arg_max(t, ord) IN (12, 19) THEN 'us' WHEN arg_max(t, ord) IN (15, 23) THEN 'them' ELSE 'none' END AS outcome,
       min(ord)::INT AS first_ord, max(ord)::INT AS last_ord, count(*)::INT AS n_events
FROM q WHERE in_point
GROUP BY game_id, side, point_no
