-- uses: feed_messages
SELECT date_trunc('month', make_timestamp(epoch_us(published_at)))::DATE AS month_start, country,
       count(*) AS n_messages,
       count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 86400e6) AS n_late,
       avg(points) AS points_mean, avg(price) AS price_mean
FROM feed_messages WHERE published_at IS NOT NULL GROUP BY ALL
