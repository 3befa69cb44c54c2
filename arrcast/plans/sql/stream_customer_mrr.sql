SELECT * FROM customer_mrr
