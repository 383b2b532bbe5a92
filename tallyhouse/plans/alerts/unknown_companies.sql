SELECT r.company_id, count(DISTINCT r.request_id) AS requests, max(r.request_id) AS last_request_id
FROM api_requests r ANTI JOIN companies c ON c.id = r.company_id
WHERE r.http_method = 'GET'
GROUP BY ALL
