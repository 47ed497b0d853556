SELECT region_id, COUNT(DISTINCT node_id) AS nodes FROM node_allocations GROUP BY region_id
