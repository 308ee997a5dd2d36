SELECT incident_id, count(DISTINCT context_id) AS event_count, list_sort(list_distinct(list(title))) AS event_titles
FROM incident_tickets t
LEFT JOIN context_events e
  ON kind = 'business' AND (e.service IS NULL OR e.service = t.service)
 AND starts_at <= started_at AND started_at < coalesce(ends_at, 'infinity')
GROUP BY ALL
