SELECT date FROM dim_date WHERE date <= DATE '2024-01-01'
