SELECT * EXCLUDE (currency) FROM ${orders_with_currency}
