SELECT region_id, COUNT(DISTINCT customer_id) AS customers FROM node_allocations GROUP BY region_id
