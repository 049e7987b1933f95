WITH days AS (
    SELECT unnest(generate_series(max(date) + 1, DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS d FROM dim_date
), placed AS (
    SELECT d, year(d) - (month(d) < 4)::INT AS fy, (month(d) + 8) % 12 + 1 AS fm, (fm + 2) // 3 AS fq,
           make_date(fy, 4, 1) AS fy_start, date_trunc('quarter', d)::DATE AS q_start,
           last_day(q_start + INTERVAL 2 MONTH) AS q_end
    FROM days
)
SELECT d AS date, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       strftime(d, '%b') AS monthname, day(d)::INT AS dayofmonth, isodow(d)::INT AS dayofweek,
       week(d)::INT AS weekofyear, dayofyear(d)::INT AS dayofyear, strftime(d, '%a') AS dayname,
       if(isodow(d) > 5, 'Weekend', 'Weekday') AS weekpart, (d - DATE '1970-01-01')::INT AS daynumber,
       date_diff('year', DATE '1970-01-01', d)::INT AS yearnumber,
       date_diff('quarter', DATE '1970-01-01', d)::INT AS quarternumber,
       date_diff('month', DATE '1970-01-01', d)::INT AS monthnumber,
       year(d) || '-Q' || quarter(d) AS year_quarter, strftime(d, '%Y-%m') AS year_month,
       date_trunc('month', d)::DATE AS start_of_month, last_day(d) AS end_of_month,
       make_date(year(d), 1, 1) AS start_of_year, make_date(year(d), 12, 31) AS end_of_year,
       q_start AS start_of_quarter, q_end AS end_of_quarter,
       date_trunc('week', d)::DATE AS start_of_week, date_trunc('week', d)::DATE + 6 AS end_of_week,
       fy::INT AS financial_year, fq::INT AS financial_quarter, fm::INT AS financial_month,
       ((d - fy_start) // 7 + 1)::INT AS financial_weekofyear, (d - fy_start + 1)::INT AS financial_dayofyear,
       fy || '-Q' || fq AS financial_year_quarter, printf('%d-%02d', fy, fm) AS financial_year_month,
       fy_start AS start_of_financial_year, make_date(fy + 1, 3, 31) AS end_of_financial_year,
       q_start AS start_of_financial_quarter, q_end AS end_of_financial_quarter
FROM placed
