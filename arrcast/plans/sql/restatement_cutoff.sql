SELECT (date_trunc('month', max(contract_start_date)) - to_months(6))::DATE AS day FROM subscription_line_items
