SELECT * FROM {{low_stock_alerts}}
