SELECT c.id AS company_id, count(a.inventory_id) AS total_alerts, 50 AS per_page,
       ceil(total_alerts / 50)::BIGINT AS total_pages
FROM companies c LEFT JOIN {{alert_details}} a ON a.company_id = c.id
GROUP BY c.id
