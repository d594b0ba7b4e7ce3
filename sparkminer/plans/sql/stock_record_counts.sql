SELECT CAST(stock_date AT TIME ZONE 'UTC' AS DATE) AS stock_date, count(*) AS records FROM item_stock GROUP BY 1
