-- Yards, huck flag and throw type of every throw event (18-24 but 21) of the current documents.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id
                   ORDER BY fetched_at DESC, len(homeEvents) + len(awayEvents) DESC, len(homeEvents) DESC) AS rn
                 FROM game_events) WHERE rn = 1),
ev AS (SELECT game_id, 'H' AS side, generate_subscripts(homeEvents, 1) - 1 AS ord, unnest(homeEvents) AS e FROM cur
       UNION ALL
       SELECT game_id, 'A' AS side, generate_subscripts(awayEvents, 1) - 1 AS ord, unnest(awayEvents) AS e FROM cur),
pts AS (
  SELECT game_id, side, ord, e.throwerX AS sx, e.throwerY AS sy,
         CASE WHEN e.type IN (18, 19, 20) THEN e.receiverX WHEN e.type IN (22, 23) THEN e.turnoverX END AS ex,
         CASE WHEN e.type IN (18, 19, 20) THEN e.receiverY WHEN e.type IN (22, 23) THEN e.turnoverY END AS ey
  FROM ev WHERE e.type IN (18, 19, 20, 22, 23, 24))
SELECT game_id, side, ord::INT AS ord,
       CASE WHEN sy IS NOT NULL AND ey IS NOT NULL THEN least(ey, 100.0) - least(sy, 100.0) END AS yards,
       coalesce(ey - sy >= 40, false) AS is_huck,
       CASE WHEN sx IS NULL OR sy IS NULL OR ex IS NULL OR ey IS NULL THEN NULL
            WHEN ey - sy >= 40 THEN 'huck' WHEN ey - sy < 0 THEN 'dump'
            WHEN abs(ex - sx) > ey - sy THEN 'swing' ELSE 'pass' END AS throw_type
FROM pts
