SELECT CASE grouping(device, os) WHEN 0 THEN 'os' WHEN 1 THEN 'device' ELSE 'all' END AS level,
       device, os, count(*) AS event_count,
       count(*) FILTER (e.missing_event_type) AS missing_type,
       count(*) FILTER (e.orphan_user) AS orphan_user,
       count(*) FILTER (e.out_of_window) AS out_of_window,
       count(*) FILTER (e.missing_event_type OR e.orphan_user OR e.out_of_window) AS any_defect
FROM audited_events e
GROUP BY ROLLUP (device, os)
