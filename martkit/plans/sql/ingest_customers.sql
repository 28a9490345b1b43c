SELECT * FROM customer_snapshots
