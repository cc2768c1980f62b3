SELECT f[2 * place + 1] AS startcell, f[2 * place + 2] AS endcell,
       count(*) AS appearances, min(place)::int AS best_rank, avg(place) AS mean_rank,
       min(f[2]::timestamp) AS first_window_end, max(f[2]::timestamp) AS last_window_end
FROM (SELECT f, unnest(range(1, 11)) AS place FROM (SELECT DISTINCT line, f FROM $old_report_fields))
WHERE startcell IS NOT NULL AND endcell IS NOT NULL
GROUP BY ALL
