-- The first deliveries and the later ones together.
SELECT *, false AS is_update FROM main.service_requests
UNION ALL BY NAME
SELECT *, true AS is_update FROM request_updates
