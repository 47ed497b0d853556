SELECT region_id, COUNT(*) AS nodes FROM node_allocations GROUP BY region_id
