SELECT category, sum(quantity)::BIGINT AS units FROM ${order_lines} GROUP BY category
