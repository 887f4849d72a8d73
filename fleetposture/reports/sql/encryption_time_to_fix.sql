-- uses: encryption_lapses
SELECT
    date_trunc('month', make_timestamp(epoch_us(began_at)))::DATE AS start_month,
    count(*) AS lapses, count(hours) AS fixed_lapses, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM (SELECT *, (epoch_us(fixed_at) - epoch_us(began_at)) / 3.6e9 AS hours FROM encryption_lapses)
GROUP BY ALL
