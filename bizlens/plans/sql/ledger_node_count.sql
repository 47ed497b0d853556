SELECT COUNT(DISTINCT node_id) AS count FROM node_allocations
