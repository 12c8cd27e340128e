SELECT o.account_number, v.account_number AS vendor_account_number, CAST(sum(o.total_due) AS DOUBLE) AS sales
FROM current_orders o JOIN vendor v ON v.account_number = o.account_number
GROUP BY 1, 2
