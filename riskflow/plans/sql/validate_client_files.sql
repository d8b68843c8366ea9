-- Exported files whose declared client count differs from the list length.
SELECT file_name, total_clients AS declared, CAST(coalesce(len(clients), 0) AS INTEGER) AS listed
FROM client_files WHERE total_clients IS DISTINCT FROM coalesce(len(clients), 0)
