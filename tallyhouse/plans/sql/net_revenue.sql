-- Monthly revenue as reported, and net of the orders that did not go through.
SELECT month, sum(revenue) AS reported_revenue,
       sum(if(state = 'cancelled', revenue, 0)) AS cancelled_revenue,
       sum(if(state = 'returned', revenue, 0)) AS returned_revenue,
       sum(if(state = 'pending', revenue, 0)) AS pending_revenue,
       sum(if(state IN ('cancelled', 'returned', 'pending'), 0, revenue)) AS net_revenue
FROM (SELECT *, lower(trim(status, ' ')) AS state FROM wide_lines WHERE has_order)
GROUP BY month
