SELECT month, borough, requests FROM monthly_counts ORDER BY month, borough
