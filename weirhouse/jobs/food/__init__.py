"""Food delivery: an audited warehouse of customers, restaurants and order patterns, and its reports."""
