SELECT o.* FROM order_lines o
WHERE o.CustomerID IS NOT NULL
  AND trim(o.CustomerID, ' ') NOT IN (SELECT trim(CustomerID, ' ') FROM customer_snapshots
                                      WHERE CustomerID IS NOT NULL)
